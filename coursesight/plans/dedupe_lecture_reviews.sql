-- One row per distinct lecture review, with the earliest fetch time of its copies.
SELECT user_id, username, rating, created_at, comment, is_reply, lecture_id, min(fetched_at) AS fetched_at
FROM lecture_reviews
GROUP BY user_id, username, rating, created_at, comment, is_reply, lecture_id
