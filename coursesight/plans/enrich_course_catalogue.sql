-- Catalogue rows with listing image and level (every matching listing row), levelled rows only.
WITH pages AS (
    SELECT category, CAST(json_extract(body, '$.unit.items') AS JSON[]) AS items
    FROM api_responses
    WHERE kind = 'category_page' AND status = 200 AND json_valid(body)
      AND json_type(body, '$.unit.items') = 'ARRAY'),
listing AS (
    SELECT TRY_CAST(it ->> 'id' AS BIGINT) AS id, it ->> 'image_125_H' AS image_url,
           it ->> 'instructional_level' AS instructional_level
    FROM (SELECT unnest(items) AS it FROM pages))
SELECT c.id, c.title, c.category, c.language, 'https://courses.example.test' || c.course_url AS course_url,
       l.image_url, l.instructional_level
FROM courses c LEFT JOIN listing l ON l.id = c.id
WHERE l.instructional_level IS NOT NULL
