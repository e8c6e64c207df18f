-- The five courses that most learners of a course take next, by first enrolments in row order.
WITH steps AS (
    SELECT user_id, platform, lecture_id AS course_id, min(seq) AS seq FROM enrolments
    WHERE platform IS NOT NULL GROUP BY ALL),
path AS (
    SELECT *, lead(platform) OVER w AS next_platform, lead(course_id) OVER w AS next_course_id
    FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY seq, platform, course_id)),
moves AS (
    SELECT platform, course_id, next_platform, next_course_id, count(DISTINCT user_id) AS learners
    FROM path WHERE next_course_id IS NOT NULL GROUP BY ALL)
SELECT platform, course_id, row_number() OVER (course ORDER BY learners DESC, next_platform, next_course_id) AS rank,
       next_platform, next_course_id, learners, learners / sum(learners) OVER course AS share
FROM moves WINDOW course AS (PARTITION BY platform, course_id) QUALIFY rank <= 5
