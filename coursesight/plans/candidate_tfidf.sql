-- Smoothed, L2-normalised TF-IDF of the cleaned English candidate documents.
WITH -- Spark's English stop-word list (181 words, StopWordsRemover default), in its own order.
stop AS (SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it',
    'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who',
    'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been',
    'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and',
    'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
    'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then',
    'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few',
    'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so',
    'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll',
    'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d',
    'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re',
    'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t',
    'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t',
    'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s',
    'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s',
    'why''s', 'would'
] AS words),
rows AS (
    SELECT id, category, subcategory, regexp_split_to_array(lower(concat_ws(' ', title, headline)), '\s+') AS parts
    FROM courses WHERE language = 'English'),
toks AS (SELECT id, category, subcategory, unnest(parts) AS tok, generate_subscripts(parts, 1) AS i FROM rows),
kept AS (
    SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY category, subcategory, i) AS pos
    FROM toks, stop WHERE tok <> '' AND NOT list_contains(stop.words, tok)),
candidates AS (
    SELECT id, list(tok ORDER BY pos) AS keywords
    FROM (SELECT id, tok, min(pos) AS pos FROM kept GROUP BY id, tok) GROUP BY id),
cleaned AS (
    SELECT id, trim(regexp_replace(k, '[0-9&\-()\x{0600}-\x{06FF}]', '', 'g')) AS k, i
    FROM (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS i FROM candidates)),
docs AS (
    SELECT c.id, coalesce(list(k ORDER BY pos) FILTER (WHERE k IS NOT NULL), []) AS keywords
    FROM candidates c LEFT JOIN (
        SELECT id, k, min(i) AS pos FROM cleaned WHERE k <> '' GROUP BY id, k) d USING (id)
    GROUP BY c.id),
terms AS (
    SELECT id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pN_]{2,}')) AS term FROM docs),
tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs),
raw AS (SELECT id, term, tf * (ln((n.n + 1.0) / (df.df + 1.0)) + 1.0) AS w FROM tf JOIN df USING (term) CROSS JOIN n),
weights AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw)
SELECT id, term, weight FROM weights
