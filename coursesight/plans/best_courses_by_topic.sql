-- The ten courses of each topic with the best mean rating, drawn to the overall mean by ten ratings.
WITH ratings AS (
    SELECT platform, course_id, rating FROM (
        SELECT 'inflearn' AS platform, lecture_id AS course_id, rating FROM {dedupe_lecture_reviews}
        UNION ALL
        SELECT 'udemy', course_id, CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                        THEN CAST(trim(rating) AS DOUBLE) END FROM {dedupe_course_reviews})
    WHERE rating BETWEEN 0.5 AND 5),
scored AS (
    SELECT platform, course_id, count(*) AS reviews, avg(rating) AS rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM ratings)) / (count(*) + 10) AS score
    FROM ratings GROUP BY platform, course_id)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, reviews DESC, platform, course_id) AS rank,
       platform, course_id, score, rating, reviews
FROM {course_topics} JOIN scored USING (platform, course_id) QUALIFY rank <= 10
