-- Content-word occurrences (longest morpheme prefix, content tags) per lecture.
WITH words AS (
    SELECT lecture_id, unnest(list_filter(regexp_split_to_array(coalesce(comment, ''), '\s+'), lambda x: x <> '')) AS word
    FROM lecture_reviews WHERE lecture_id IS NOT NULL),
vocab AS (SELECT DISTINCT word FROM words),
prefixes AS (SELECT word, substring(word, 1, CAST(i AS INTEGER)) AS p FROM vocab, unnest(range(1, length(word) + 1)) AS t(i)),
best AS (
    SELECT word, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
    FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY word)
SELECT w.lecture_id, b.surface AS token, b.tag, count(*) AS count
FROM words w JOIN best b USING (word)
WHERE b.tag IN ('NNG', 'MAG', 'VV', 'SL', 'VA')
GROUP BY w.lecture_id, b.surface, b.tag
