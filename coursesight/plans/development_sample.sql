-- The first 5,000 course reviews by a total order over every column.
SELECT review_id, course_id, user_name, rating, comment, created, fetched_at
FROM course_reviews
ORDER BY review_id NULLS FIRST, fetched_at NULLS FIRST, created NULLS FIRST, course_id NULLS FIRST,
         rating NULLS FIRST, user_name NULLS FIRST, comment NULLS FIRST
LIMIT 5000
