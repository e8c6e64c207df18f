-- Typed lecture catalogue: numeric star rating, list columns split into trimmed non-empty pieces.
SELECT lecture_id, title,
       CASE WHEN regexp_full_match(trim(star_rate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(star_rate) AS DOUBLE) END AS star,
       level,
       list_filter(list_transform(string_split(coalesce(skills, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS skills,
       list_filter(list_transform(string_split(coalesce(parent_categories, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS parent_categories,
       list_filter(list_transform(string_split(coalesce(child_categories, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS child_categories,
       price, instructor_id
FROM lectures
