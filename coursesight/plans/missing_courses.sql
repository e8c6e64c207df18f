-- Courses that reviews or enrolments name but their own site's catalogue lacks.
WITH named AS (
    SELECT 'inflearn' AS platform, lecture_id AS course_id, 1 AS r, 0 AS e FROM lecture_reviews
    UNION ALL SELECT 'udemy', course_id, 1, 0 FROM course_reviews
    UNION ALL SELECT platform, lecture_id, 0, 1 FROM enrolments WHERE platform IN ('inflearn', 'udemy')),
known AS (SELECT 'inflearn' AS platform, lecture_id AS course_id FROM lectures UNION SELECT 'udemy', id FROM courses)
SELECT platform, course_id, sum(r)::BIGINT AS reviews, sum(e)::BIGINT AS enrolments
FROM named ANTI JOIN known USING (platform, course_id)
WHERE course_id IS NOT NULL GROUP BY platform, course_id
