-- Stored reviews, and those of saved responses that have no equal among them.
WITH pages AS (
    SELECT course_id, arg_max_null(body, (attempt, fetched_at)) AS body, arg_max(fetched_at, (attempt, fetched_at)) AS fetched_at
    FROM api_responses WHERE kind = 'review_page' AND status = 200 AND json_valid(body) GROUP BY course_id, page),
flat AS (
    SELECT course_id, fetched_at, unnest(CAST(json_extract(body, '$.data.items') AS JSON[])) AS it
    FROM pages WHERE json_type(body, '$.data.items') = 'ARRAY'),
crawled AS (
    SELECT TRY_CAST(it ->> 'userId' AS BIGINT) AS user_id, it ->> 'userName' AS username, TRY_CAST(it ->> 'star' AS DOUBLE) AS rating,
           it ->> 'createdAt' AS created_at, it ->> 'body' AS comment,
           coalesce(json_type(it, '$.comments') = 'ARRAY' AND json_array_length(it, '$.comments') > 0, false) AS is_reply,
           course_id AS lecture_id, min(fetched_at) AS fetched_at
    FROM flat GROUP BY ALL)
SELECT * FROM lecture_reviews
UNION ALL
SELECT * FROM crawled c WHERE NOT EXISTS (
    SELECT 1 FROM lecture_reviews s
    WHERE (s.user_id, s.username, s.rating, s.created_at, s.comment, s.is_reply, s.lecture_id)
          IS NOT DISTINCT FROM (c.user_id, c.username, c.rating, c.created_at, c.comment, c.is_reply, c.lecture_id))
