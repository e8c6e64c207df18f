-- Reviews with text per lecture (NULL lecture or comment excluded).
SELECT lecture_id, count(*) AS comment_count
FROM lecture_reviews
WHERE lecture_id IS NOT NULL AND comment IS NOT NULL
GROUP BY lecture_id
