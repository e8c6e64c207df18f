-- Highest plain TF-IDF of each content word over a lecture's reviews (each review row a document).
WITH docs AS (
    SELECT row_number() OVER () AS rid, lecture_id, comment FROM lecture_reviews WHERE lecture_id IS NOT NULL),
words AS (
    SELECT rid, lecture_id, unnest(list_filter(regexp_split_to_array(coalesce(comment, ''), '\s+'), lambda x: x <> '')) AS word
    FROM docs),
vocab AS (SELECT DISTINCT word FROM words),
prefixes AS (SELECT word, substring(word, 1, CAST(i AS INTEGER)) AS p FROM vocab, unnest(range(1, length(word) + 1)) AS t(i)),
best AS (
    SELECT word, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
    FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY word),
tf AS (
    SELECT w.rid, w.lecture_id, b.surface AS term, count(*) AS tf
    FROM words w JOIN best b USING (word) WHERE b.tag IN ('NNG', 'MAG', 'VV', 'SL', 'VA')
    GROUP BY w.rid, w.lecture_id, b.surface),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs)
SELECT tf.lecture_id, tf.term AS word, max(tf.tf * ln((n.n + 1.0) / (df.df + 1.0))) AS tfidf_value
FROM tf JOIN df USING (term) CROSS JOIN n
GROUP BY tf.lecture_id, tf.term
