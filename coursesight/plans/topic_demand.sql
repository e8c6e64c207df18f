-- Enrolments, learners and published courses per quarter and topic, empty quarters included.
WITH topics AS (SELECT * FROM {course_topics}),
quarters AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(enrolled_at)), date_trunc('quarter', max(enrolled_at)), INTERVAL 3 MONTH)) AS q
    FROM enrolments),
published AS (
    SELECT platform, course_id, min(try_cast(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t FROM (
        SELECT 'inflearn' AS platform, lecture_id AS course_id, published_at AS t FROM lectures
        UNION ALL SELECT 'udemy', id, published_time FROM courses)
    GROUP BY platform, course_id),
offered AS (
    SELECT q, topic, count(*) FILTER (WHERE t IS NULL OR t < q + INTERVAL 3 MONTH) AS courses
    FROM topics JOIN published USING (platform, course_id) CROSS JOIN quarters GROUP BY q, topic),
demand AS (
    SELECT date_trunc('quarter', enrolled_at) AS q, topic, count(*) AS enrolments, count(DISTINCT user_id) AS learners
    FROM enrolments e JOIN topics t ON t.platform = e.platform AND t.course_id = e.lecture_id GROUP BY ALL)
SELECT year(q) || '-Q' || quarter(q), topic, coalesce(enrolments, 0), coalesce(learners, 0), courses,
       coalesce(learners, 0) / nullif(courses, 0)
FROM offered LEFT JOIN demand USING (q, topic)
