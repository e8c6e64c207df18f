-- Lower-cased skills of lectures and topics of courses, each once per course.
SELECT DISTINCT platform, course_id, lower(trim(topic)) AS topic FROM (
    SELECT 'inflearn' AS platform, lecture_id AS course_id, unnest(string_split(skills, ',')) AS topic FROM lectures
    UNION ALL SELECT 'udemy', id, topic FROM courses)
WHERE trim(topic) <> ''
