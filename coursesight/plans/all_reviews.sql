-- Both sites' reviews with a platform label and a numeric rating.
SELECT 'inflearn' AS platform, lecture_id AS course_id, username AS user_name, rating, comment, fetched_at
FROM lecture_reviews
UNION ALL
SELECT 'udemy', course_id, user_name,
       CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(rating) AS DOUBLE) END,
       comment, fetched_at
FROM course_reviews
