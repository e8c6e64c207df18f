-- Catalogue rows and distinct courses per declared language.
SELECT language, count(*) AS row_count, count(DISTINCT id) AS course_count
FROM courses
GROUP BY language
