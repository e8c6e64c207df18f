-- Review pages 1..n per lecture, n from its best usable first page.
WITH firsts AS (
    SELECT course_id,
           arg_max_null(TRY_CAST(json_extract(body, '$.data.totalPage') AS BIGINT), (attempt, fetched_at)) AS n
    FROM api_responses
    WHERE kind = 'review_page' AND status = 200 AND page = 1 AND json_valid(body)
    GROUP BY course_id)
SELECT course_id, CAST(p AS INTEGER) AS page
FROM firsts, unnest(range(1, n + 1)) AS t(p)
WHERE n >= 1
