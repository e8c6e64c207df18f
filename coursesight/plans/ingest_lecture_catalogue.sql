-- One catalogue row per lecture from the latest usable course-search response naming it.
WITH usable AS (
    SELECT response_id, fetched_at, CAST(json_extract(body, '$.data.items') AS JSON[]) AS items
    FROM api_responses
    WHERE kind = 'course_search' AND status = 200 AND json_valid(body)
      AND json_type(body, '$.data.items') = 'ARRAY'),
flat AS (SELECT response_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM usable),
rows AS (
    SELECT response_id, fetched_at, pos,
           TRY_CAST(json_extract(it, '$.course.id') AS BIGINT) AS lecture_id,
           json_extract_string(it, '$.course.slug') AS slug,
           json_extract_string(it, '$.course.thumbnailUrl') AS thumbnailUrl,
           json_extract_string(it, '$.course.title') AS title,
           json_extract_string(it, '$.course.description') AS description,
           TRY_CAST(json_extract(it, '$.course.reviewCount') AS BIGINT) AS reviewCount,
           TRY_CAST(json_extract(it, '$.course.studentCount') AS BIGINT) AS studentCount,
           TRY_CAST(json_extract(it, '$.course.likeCount') AS BIGINT) AS likeCount,
           TRY_CAST(json_extract(it, '$.course.star') AS DOUBLE) AS star,
           TRY_CAST(json_extract(it, '$.course.isExclusive') AS BOOLEAN) AS isExclusive,
           TRY_CAST(json_extract(it, '$.course.isNew') AS BOOLEAN) AS isNew,
           TRY_CAST(json_extract(it, '$.course.isUpdated') AS BOOLEAN) AS isUpdated,
           json_extract_string(it, '$.course.updatedAt') AS updatedAt,
           json_extract_string(it, '$.course.publishedAt') AS publishedAt,
           TRY_CAST(json_extract(it, '$.instructor.id') AS BIGINT) AS instructor_id,
           json_extract_string(it, '$.instructor.name') AS instructor_name,
           json_extract_string(it, '$.course.metadata.level') AS level,
           coalesce(array_to_string(TRY_CAST(json_extract(it, '$.course.metadata.skills') AS VARCHAR[]), ', '), '') AS skills,
           coalesce(array_to_string(TRY_CAST(json_extract(it, '$.course.metadata.parentCategories') AS VARCHAR[]), ', '), '') AS parentCategories,
           coalesce(array_to_string(TRY_CAST(json_extract(it, '$.course.metadata.childCategories') AS VARCHAR[]), ', '), '') AS childCategories,
           TRY_CAST(json_extract(it, '$.listPrice.payPrice') AS DOUBLE) AS price
    FROM flat),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lecture_id ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
    FROM rows WHERE lecture_id IS NOT NULL)
SELECT lecture_id, slug, thumbnailUrl, title, description, reviewCount, studentCount, likeCount, star,
       isExclusive, isNew, isUpdated, updatedAt, publishedAt, instructor_id, instructor_name, level,
       skills, parentCategories, childCategories, price
FROM ranked WHERE rn = 1
