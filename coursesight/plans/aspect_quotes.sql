-- The three comments that speak most for and most against each aspect of a course.
WITH vec AS (
    SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS n FROM word_vectors),
seeds AS (SELECT DISTINCT word, language FROM aspect_seeds),
pairs AS (
    SELECT s.word, s.language, c.word AS neighbour,
           CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0 WHEN q.word = c.word THEN 1.0
                ELSE list_dot_product(q.vector, c.vector) / (q.n * c.n) END AS cosine
    FROM seeds s JOIN vec q USING (word) JOIN vec c ON language = 'en' OR c.word <> q.word),
weights AS (
    SELECT word, language, sum(greatest(cosine, 0)) AS w FROM (
        SELECT *, row_number() OVER (PARTITION BY word, language ORDER BY cosine DESC, neighbour) AS rk FROM pairs)
    WHERE rk <= length(word) GROUP BY ALL),
comments AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT 'udemy' AS platform, 'en' AS language, course_id, comment
        FROM course_reviews SEMI JOIN courses ON course_id = courses.id WHERE comment IS NOT NULL
        UNION ALL
        SELECT DISTINCT 'inflearn', 'ko', lecture_id, comment
        FROM lecture_reviews SEMI JOIN lectures USING (lecture_id) WHERE comment IS NOT NULL)),
korean AS (
    SELECT id, unnest(list_filter(regexp_split_to_array(comment, '\s+'), lambda x: x <> '')) AS word
    FROM comments WHERE language = 'ko'),
prefixes AS (
    SELECT word, substring(word, 1, CAST(i AS INTEGER)) AS surface
    FROM (SELECT DISTINCT word FROM korean), unnest(range(1, length(word) + 1)) AS t(i)),
longest AS (
    SELECT word, arg_max(surface, length(surface)) AS surface, arg_max(tag, length(surface)) AS tag
    FROM prefixes JOIN morphemes USING (surface) GROUP BY word),
tokens AS (
    SELECT id, surface AS word FROM korean JOIN longest USING (word) WHERE tag IN ('NNG', 'MAG', 'VV', 'SL', 'VA')
    UNION ALL
    SELECT id, word FROM (SELECT id, unnest(string_split(comment, ' ')) AS word FROM comments WHERE language = 'en')
    WHERE lower(word) NOT IN {english_stop_words}),
scores AS (
    SELECT id, aspect, a.polarity, round(sum(w), 6) AS score
    FROM tokens JOIN comments USING (id) JOIN aspect_seeds a USING (word, language) JOIN weights USING (word, language) GROUP BY ALL),
balances AS (
    SELECT id, aspect, round(sum(CASE polarity WHEN 'positive' THEN score ELSE -score END), 6) AS balance FROM scores GROUP BY ALL)
SELECT platform, course_id, aspect, CASE WHEN balance > 0 THEN 'positive' ELSE 'negative' END AS polarity,
       row_number() OVER (PARTITION BY platform, course_id, aspect, balance > 0 ORDER BY abs(balance) DESC, comment) AS rank,
       comment, balance
FROM balances JOIN comments USING (id) WHERE balance <> 0 QUALIFY rank <= 3
