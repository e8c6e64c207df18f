-- Five tags per Korean course: Korean topic terms first, then by TF-IDF of the keyword as written.
WITH rows AS (SELECT id, category, subcategory, title, headline FROM courses WHERE language = 'Korean'),
fields AS (
    SELECT id, category, subcategory, 1 AS f, title AS text FROM rows
    UNION ALL
    SELECT id, category, subcategory, 2 AS f, headline AS text FROM rows),
split AS (
    SELECT *, list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'), lambda x: x <> '') AS parts FROM fields),
words AS (SELECT id, category, subcategory, f, unnest(parts) AS w, generate_subscripts(parts, 1) AS i FROM split),
vocab AS (SELECT DISTINCT w FROM words),
prefixes AS (SELECT w, substring(w, 1, CAST(i AS INTEGER)) AS p FROM vocab, unnest(range(1, length(w) + 1)) AS t(i)),
best AS (
    SELECT w, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
    FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY w),
toks AS (
    SELECT id, category, subcategory, f, 1 AS g, i, b.surface AS tok
    FROM words JOIN best b USING (w) WHERE b.tag IN ('NNG', 'NP')
    UNION ALL
    SELECT id, category, subcategory, f, 2 AS g, i, w AS tok FROM words WHERE regexp_full_match(w, '\pL+')),
ordered AS (
    SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY category, subcategory, f, g, i) AS pos FROM toks),
candidates AS (
    SELECT id, list(tok ORDER BY pos) AS keywords
    FROM (SELECT id, tok, min(pos) AS pos FROM ordered GROUP BY id, tok) GROUP BY id),
docs AS (
    SELECT c.id, coalesce(list(k ORDER BY pos) FILTER (WHERE k IS NOT NULL), []) AS keywords
    FROM candidates c LEFT JOIN (
        SELECT id, k, min(i) AS pos
        FROM (SELECT id, trim(unnest(keywords)) AS k, generate_subscripts(keywords, 1) AS i FROM candidates)
        WHERE k <> '' GROUP BY id, k) d USING (id)
    GROUP BY c.id),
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
