-- One row per review id: the latest fetch, ties by the greatest remaining columns (NULL lowest).
SELECT review_id, course_id, user_name, rating, comment, created, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY fetched_at DESC NULLS LAST, comment DESC NULLS LAST, rating DESC NULLS LAST,
                 user_name DESC NULLS LAST, course_id DESC NULLS LAST, created DESC NULLS LAST) AS rn
    FROM course_reviews)
WHERE rn = 1
