-- Seed weights from the supplied vectors, excluding (by word) or including (by vector) the seed.
WITH vec AS (
    SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS n FROM word_vectors),
pairs AS (
    SELECT q.word, c.word AS neighbour,
           CASE WHEN q.word = c.word THEN (CASE WHEN q.n > 0 THEN 1.0 ELSE 0.0 END)
                WHEN q.n > 0 AND c.n > 0 THEN list_dot_product(q.vector, c.vector) / (q.n * c.n)
                ELSE 0.0 END AS cosine
    FROM vec q JOIN (SELECT DISTINCT word FROM aspect_seeds) s ON q.word = s.word CROSS JOIN vec c),
by_word AS (
    SELECT word, sum(greatest(cosine, 0)) AS w FROM (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, neighbour) AS rk
        FROM pairs WHERE neighbour <> word)
    WHERE rk <= length(word) GROUP BY word),
by_vector AS (
    SELECT word, sum(greatest(cosine, 0)) AS w FROM (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, neighbour) AS rk FROM pairs)
    WHERE rk <= length(word) GROUP BY word)
SELECT a.language, a.aspect, a.polarity, a.word,
       coalesce(bw.w, 0.0) AS weight_by_word, coalesce(bv.w, 0.0) AS weight_by_vector
FROM aspect_seeds a LEFT JOIN by_word bw ON bw.word = a.word LEFT JOIN by_vector bv ON bv.word = a.word
