-- Items of usable category listing pages.
WITH pages AS (
    SELECT category, CAST(json_extract(body, '$.unit.items') AS JSON[]) AS items
    FROM api_responses
    WHERE kind = 'category_page' AND status = 200 AND json_valid(body)
      AND json_type(json_extract(body, '$.unit.items')) = 'ARRAY'),
flat AS (SELECT category, unnest(items) AS it FROM pages)
SELECT TRY_CAST(it ->> 'id' AS BIGINT) AS id, it ->> 'image_125_H' AS image_url,
       it ->> 'instructional_level' AS instructional_level, category
FROM flat
