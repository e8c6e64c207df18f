-- Course reviews whose rating text is empty, N/A, NULL or a number from 0.5 to 5.
WITH typed AS (
    SELECT *, trim(rating) AS t,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(rating) AS DOUBLE) END AS v
    FROM course_reviews)
SELECT review_id, course_id, user_name,
       CASE WHEN t IS NULL OR t = '' OR upper(t) = 'N/A' THEN NULL ELSE v END AS rating,
       comment, created, fetched_at
FROM typed
WHERE t IS NULL OR t = '' OR upper(t) = 'N/A' OR (v >= 0.5 AND v <= 5)
