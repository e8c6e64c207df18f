-- The 100 most frequent title terms with total and document counts.
WITH docs AS (SELECT DISTINCT id, title FROM courses),
toks AS (
    SELECT id, title, unnest(regexp_split_to_array(lower(coalesce(title, '')), '\s+')) AS term FROM docs),
per_doc AS (SELECT id, title, term, count(*) AS n FROM toks WHERE term <> '' GROUP BY id, title, term),
counts AS (SELECT term, sum(n) AS total_count, count(*) AS doc_count FROM per_doc GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank,
       CAST(total_count AS BIGINT) AS total_count, doc_count
FROM counts ORDER BY total_count DESC, term LIMIT 100
