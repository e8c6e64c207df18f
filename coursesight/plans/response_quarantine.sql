-- Status-200 responses whose body is not JSON or lacks its expected list (or object).
WITH checked AS (
    SELECT response_id, kind,
           CASE WHEN NOT json_valid(body) THEN 'malformed'
                WHEN kind IN ('course_search', 'review_page')
                     AND coalesce(json_type(body, '$.data.items'), '') <> 'ARRAY' THEN 'unexpected_shape'
                WHEN kind = 'category_page'
                     AND coalesce(json_type(body, '$.unit.items'), '') <> 'ARRAY' THEN 'unexpected_shape'
                WHEN kind = 'course_detail' AND json_type(body) <> 'OBJECT' THEN 'unexpected_shape' END AS reason
    FROM api_responses WHERE status = 200)
SELECT response_id, kind, reason FROM checked WHERE reason IS NOT NULL
