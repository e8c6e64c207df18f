-- After a full run: one row per resolved ('done') course, its first catalogue row plus the thumbnail.
WITH resolved AS (
    SELECT * FROM (
        -- Thumbnail state of each catalogued course from its latest course-detail response.
        WITH ids AS (SELECT DISTINCT id FROM courses),
        latest AS (
            SELECT course_id AS id, arg_max_null({'status': status, 'body': body}, (attempt, fetched_at, response_id)) AS r
            FROM api_responses WHERE kind = 'course_detail' GROUP BY course_id),
        joined AS (
            SELECT ids.id, latest.r IS NULL AS none, latest.r.status AS status, latest.r.body AS body
            FROM ids LEFT JOIN latest ON latest.id = ids.id),
        read AS (
            SELECT *, json_valid(body) AS ok,
                   CASE WHEN json_valid(body) THEN json_extract_string(body, '$.image_480x270') END AS img
            FROM joined),
        decided AS (
            SELECT id,
                   CASE WHEN none THEN 'pending'
                        WHEN status = 200 AND NOT ok THEN NULL
                        WHEN status = 200 AND coalesce(img <> '', false) THEN 'done'
                        WHEN status = 200 THEN 'pending'
                        WHEN status IN (403, 404) THEN 'done'
                        WHEN status IN (429, 503) THEN 'pending' END AS state,
                   CASE WHEN status = 200 AND coalesce(img <> '', false) THEN img
                        WHEN status IN (403, 404) THEN '/static/default-course.svg' END AS thumbnail
            FROM read)
        SELECT id, state, thumbnail FROM decided WHERE state IS NOT NULL
    )),
first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY category, subcategory) AS rn FROM courses)
    WHERE rn = 1)
SELECT f.*, r.thumbnail FROM first f JOIN resolved r ON r.id = f.id WHERE r.state = 'done'
