-- The ten best BM25 matches of every topic term among the courses of both catalogues.
WITH texts AS (
    SELECT 'inflearn' AS platform, lecture_id AS course_id, unnest([title, description, skills]) AS text FROM lectures
    UNION ALL SELECT * FROM (SELECT DISTINCT 'udemy', id, title FROM courses)
    UNION ALL SELECT * FROM (SELECT DISTINCT 'udemy', id, headline FROM courses)
    UNION ALL SELECT * FROM (SELECT DISTINCT 'udemy', id, topic FROM courses)),
words AS (
    SELECT platform, course_id,
           lower(unnest(regexp_extract_all(regexp_replace(text, '<[^>]*>', ' ', 'g'), '[\pL\p{Nd}]+'))) AS word
    FROM texts),
documents AS (
    SELECT platform, course_id, count(word) AS length
    FROM (SELECT DISTINCT platform, course_id FROM texts) LEFT JOIN words USING (platform, course_id) GROUP BY ALL),
asked AS (SELECT DISTINCT term, language, lower(unnest(regexp_extract_all(term, '[\pL\p{Nd}]+'))) AS asked FROM topic_terms),
found AS (
    SELECT term, asked, platform, course_id, count(*) AS f
    FROM asked JOIN words ON word = asked OR language = 'ko' AND starts_with(word, asked) GROUP BY ALL),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY term, asked) AS n FROM found JOIN documents USING (platform, course_id)),
scored AS (
    SELECT term, platform, course_id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)) AS score
    FROM weighed, (SELECT count(*) AS total, avg(length) AS mean_length FROM documents) GROUP BY ALL)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, platform, course_id) AS rank, platform, course_id, score
FROM scored QUALIFY rank <= 10
