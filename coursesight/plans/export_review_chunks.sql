-- Course id and comment of every review.
SELECT course_id, comment FROM course_reviews
