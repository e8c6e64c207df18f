-- Whole courses packed in ascending id order into chunks closed at 500,000 rows.
WITH RECURSIVE counts AS (
    SELECT course_id, count(*) AS row_count, row_number() OVER (ORDER BY course_id) AS i
    FROM course_reviews WHERE course_id IS NOT NULL GROUP BY course_id),
walk AS (
    SELECT i, course_id, row_count, 1 AS chunk,
           CASE WHEN row_count >= 500000 THEN 0 ELSE row_count END AS filled,
           row_count >= 500000 AS closed
    FROM counts WHERE i = 1
    UNION ALL
    SELECT c.i, c.course_id, c.row_count,
           CASE WHEN w.closed THEN w.chunk + 1 ELSE w.chunk END,
           CASE WHEN w.filled + c.row_count >= 500000 THEN 0 ELSE w.filled + c.row_count END,
           w.filled + c.row_count >= 500000
    FROM walk w JOIN counts c ON c.i = w.i + 1)
SELECT course_id, CAST(chunk AS INTEGER) AS chunk, row_count FROM walk
