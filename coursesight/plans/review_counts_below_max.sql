-- Lecture review counts without every lecture tied at the largest count.
WITH counts AS (
    SELECT lecture_id, count(*) AS comment_count
    FROM lecture_reviews
    WHERE lecture_id IS NOT NULL AND comment IS NOT NULL
    GROUP BY lecture_id)
SELECT lecture_id, comment_count
FROM counts
WHERE comment_count < (SELECT max(comment_count) FROM counts)
