-- Ten most similar other words of each seed word with a vector.
WITH vec AS (
    SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS n FROM word_vectors),
pairs AS (
    SELECT q.word, c.word AS neighbour,
           CASE WHEN q.n > 0 AND c.n > 0 THEN list_dot_product(q.vector, c.vector) / (q.n * c.n)
                ELSE 0.0 END AS cosine
    FROM vec q JOIN (SELECT DISTINCT word FROM aspect_seeds) s ON q.word = s.word
    JOIN vec c ON c.word <> q.word),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, neighbour) AS rk FROM pairs)
SELECT word, CAST(rk AS INTEGER) AS rank, neighbour, cosine FROM ranked WHERE rk <= 10
