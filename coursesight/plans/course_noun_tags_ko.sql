-- Five tags per Korean course from the nouns that its keywords start with.
WITH keywords AS (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS i FROM {korean_keyword_candidates}),
stems AS (
    SELECT id, i, arg_max(surface, length(surface)) AS k, arg_max(tag, length(surface)) AS tag
    FROM keywords JOIN morphemes ON surface <> '' AND starts_with(k, surface) GROUP BY id, i),
docs AS (
    SELECT id, list(k ORDER BY i) AS keywords
    FROM (SELECT id, k, min(i) AS i FROM stems WHERE tag LIKE 'N%' GROUP BY id, k) GROUP BY id),
terms AS (
    SELECT id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pN_]{2,}')) AS term FROM docs),
tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs),
raw AS (SELECT id, term, tf * (ln((n.n + 1.0) / (df.df + 1.0)) + 1.0) AS w FROM tf JOIN df USING (term) CROSS JOIN n),
weights AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw),
kw AS (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS pos FROM docs),
scored AS (
    SELECT kw.id, kw.k, kw.pos, t.term IS NOT NULL AS in_dict, coalesce(w.weight, 0.0) AS score
    FROM kw
    LEFT JOIN (SELECT DISTINCT term FROM topic_terms WHERE language = 'ko') t ON t.term = kw.k
    LEFT JOIN weights w ON w.id = kw.id AND w.term = kw.k),
ranked AS (
    SELECT id, k, row_number() OVER (
        PARTITION BY id ORDER BY NOT in_dict, CASE WHEN in_dict THEN 0.0 ELSE -round(score, 6) END, pos) AS rk
    FROM scored)
SELECT d.id,
       max(k) FILTER (WHERE rk = 1) AS topword1, max(k) FILTER (WHERE rk = 2) AS topword2,
       max(k) FILTER (WHERE rk = 3) AS topword3, max(k) FILTER (WHERE rk = 4) AS topword4,
       max(k) FILTER (WHERE rk = 5) AS topword5
FROM docs d LEFT JOIN ranked r ON r.id = d.id
GROUP BY d.id
