-- The ten untaken courses per user whose tags weigh most among the user's five.
WITH interests AS (
    SELECT user_id, unnest([topword1, topword2, topword3, topword4, topword5]) AS tag, unnest([3.0, 2.5, 2.0, 1.5, 1.0]) AS weight
    FROM {user_profiles}),
tags AS (
    SELECT DISTINCT id AS course_id, unnest([topword1, topword2, topword3, topword4, topword5]) AS tag
    FROM (SELECT * FROM {course_tags_en} UNION ALL SELECT * FROM {course_tags_ko})),
popularity AS (SELECT id AS course_id, max(num_subscribers) AS subscribers FROM courses GROUP BY id),
matches AS (SELECT user_id, course_id, sum(weight)::DOUBLE AS match FROM interests JOIN tags USING (tag) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY match DESC, subscribers DESC NULLS LAST, course_id) AS position,
       course_id, match
FROM matches LEFT JOIN popularity USING (course_id)
ANTI JOIN (SELECT user_id, lecture_id AS course_id FROM enrolments WHERE platform = 'udemy') USING (user_id, course_id)
QUALIFY position <= 10
