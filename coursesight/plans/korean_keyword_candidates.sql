-- Candidate keywords of every Korean course: nouns (longest morpheme prefix tagged NNG or NP),
-- then all-letter words, of title then headline, over its rows by (category, subcategory).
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
    FROM (SELECT id, tok, min(pos) AS pos FROM ordered GROUP BY id, tok) GROUP BY id)
SELECT id, keywords FROM candidates
