-- Exact percentiles of the seconds between a review's creation and its fetch, per site and month of creation.
WITH lags AS (
    SELECT 'inflearn' AS platform, try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created, fetched_at FROM lecture_reviews
    UNION ALL SELECT 'udemy', created, fetched_at FROM course_reviews),
numbered AS (
    SELECT platform, strftime(created, '%Y-%m') AS month, (epoch_us(fetched_at) - epoch_us(created)) / 1e6 AS lag,
           row_number() OVER (PARTITION BY platform, month ORDER BY epoch_us(fetched_at) - epoch_us(created)) AS i,
           count(*) OVER (PARTITION BY platform, month) AS n
    FROM lags WHERE created IS NOT NULL)
SELECT platform, month, count(*) AS reviews, min(lag) FILTER (WHERE 100 * i >= 50 * n), min(lag) FILTER (WHERE 100 * i >= 95 * n),
       min(lag) FILTER (WHERE 100 * i >= 99 * n), max(lag)
FROM numbered GROUP BY platform, month
