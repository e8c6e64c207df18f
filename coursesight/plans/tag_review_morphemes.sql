-- Each distinct review word with its longest dictionary prefix and its occurrences.
WITH words AS (
    SELECT unnest(list_filter(regexp_split_to_array(coalesce(comment, ''), '\s+'), lambda x: x <> '')) AS word
    FROM lecture_reviews),
counts AS (SELECT word, count(*) AS occurrences FROM words GROUP BY word),
prefixes AS (SELECT word, substring(word, 1, CAST(i AS INTEGER)) AS p FROM counts, unnest(range(1, length(word) + 1)) AS t(i)),
best AS (
    SELECT word, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
    FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY word)
SELECT c.word, b.surface, b.tag, c.occurrences FROM counts c LEFT JOIN best b USING (word)
