-- Aspect ratings per catalogue category and subcategory over their courses' reviews.
WITH -- Spark's English stop-word list (181 words, StopWordsRemover default), in its own order.
stop AS (SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it',
    'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who',
    'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been',
    'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and',
    'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
    'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then',
    'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few',
    'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so',
    'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll',
    'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d',
    'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re',
    'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t',
    'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t',
    'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s',
    'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s',
    'why''s', 'would'
] AS words),
reviews AS (
    SELECT row_number() OVER () AS rid, review_id, course_id, comment FROM course_reviews),
vec AS (
    SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS n FROM word_vectors),
pairs AS (
    SELECT q.word, c.word AS neighbour,
           CASE WHEN q.word = c.word THEN (CASE WHEN q.n > 0 THEN 1.0 ELSE 0.0 END)
                WHEN q.n > 0 AND c.n > 0 THEN list_dot_product(q.vector, c.vector) / (q.n * c.n)
                ELSE 0.0 END AS cosine
    FROM vec q JOIN (SELECT DISTINCT word FROM aspect_seeds WHERE language = 'en') s ON q.word = s.word
    CROSS JOIN vec c),
weights AS (
    SELECT word, sum(greatest(cosine, 0)) AS w FROM (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, neighbour) AS rk FROM pairs)
    WHERE rk <= length(word) GROUP BY word),
lex AS (
    SELECT a.aspect, a.polarity, a.word, coalesce(w.w, 0.0) AS w
    FROM aspect_seeds a LEFT JOIN weights w USING (word) WHERE a.language = 'en'),
toks AS (SELECT rid, unnest(string_split(coalesce(comment, ''), ' ')) AS tok FROM reviews),
kept AS (SELECT rid, tok FROM toks, stop WHERE NOT list_contains(stop.words, lower(tok))),
scores AS (
    SELECT r.rid, r.review_id, r.course_id,
           round(coalesce(sum(CASE WHEN l.aspect = 'level' AND l.polarity = 'positive' THEN l.w END), 0), 6) AS level_pos,
           round(coalesce(sum(CASE WHEN l.aspect = 'level' AND l.polarity = 'negative' THEN l.w END), 0), 6) AS level_neg,
           round(coalesce(sum(CASE WHEN l.aspect = 'teaching' AND l.polarity = 'positive' THEN l.w END), 0), 6) AS teaching_pos,
           round(coalesce(sum(CASE WHEN l.aspect = 'teaching' AND l.polarity = 'negative' THEN l.w END), 0), 6) AS teaching_neg,
           round(coalesce(sum(CASE WHEN l.aspect = 'reference' AND l.polarity = 'positive' THEN l.w END), 0), 6) AS reference_pos,
           round(coalesce(sum(CASE WHEN l.aspect = 'reference' AND l.polarity = 'negative' THEN l.w END), 0), 6) AS reference_neg,
           round(coalesce(sum(CASE WHEN l.aspect = 'practice' AND l.polarity = 'positive' THEN l.w END), 0), 6) AS practice_pos,
           round(coalesce(sum(CASE WHEN l.aspect = 'practice' AND l.polarity = 'negative' THEN l.w END), 0), 6) AS practice_neg
    FROM reviews r LEFT JOIN kept k ON k.rid = r.rid LEFT JOIN lex l ON l.word = k.tok
    GROUP BY r.rid, r.review_id, r.course_id),
scored AS (
    SELECT *, CASE WHEN round((level_pos + teaching_pos + reference_pos + practice_pos) - (level_neg + teaching_neg + reference_neg + practice_neg), 6) >= 0 THEN 1 ELSE -1 END AS polarity FROM scores),
polar AS (
    SELECT s.*, o.category, o.subcategory FROM scored s
    JOIN (SELECT DISTINCT id, category, subcategory FROM courses) o ON o.id = s.course_id),
stats AS (
    SELECT category, subcategory,
           min(level_pos) AS level_pos_min, max(level_pos) AS level_pos_max, avg(level_pos) AS level_pos_avg,
           min(level_neg) AS level_neg_min, max(level_neg) AS level_neg_max, avg(level_neg) AS level_neg_avg,
           min(teaching_pos) AS teaching_pos_min, max(teaching_pos) AS teaching_pos_max, avg(teaching_pos) AS teaching_pos_avg,
           min(teaching_neg) AS teaching_neg_min, max(teaching_neg) AS teaching_neg_max, avg(teaching_neg) AS teaching_neg_avg,
           min(reference_pos) AS reference_pos_min, max(reference_pos) AS reference_pos_max, avg(reference_pos) AS reference_pos_avg,
           min(reference_neg) AS reference_neg_min, max(reference_neg) AS reference_neg_max, avg(reference_neg) AS reference_neg_avg,
           min(practice_pos) AS practice_pos_min, max(practice_pos) AS practice_pos_max, avg(practice_pos) AS practice_pos_avg,
           min(practice_neg) AS practice_neg_min, max(practice_neg) AS practice_neg_max, avg(practice_neg) AS practice_neg_avg,
           count(*) FILTER (WHERE polarity = 1) AS good,
           count(*) FILTER (WHERE polarity = -1) AS bad
    FROM polar GROUP BY category, subcategory)
SELECT s.category, s.subcategory,
       least(greatest((CASE WHEN level_pos_max > level_pos_min THEN 10.0 * (level_pos_avg - level_pos_min) / (level_pos_max - level_pos_min) ELSE 0.0 END) - (CASE WHEN level_neg_max > level_neg_min THEN 10.0 * (level_neg_avg - level_neg_min) / (level_neg_max - level_neg_min) ELSE 0.0 END) + 3.0, 1.0), 5.0) AS level,
       least(greatest((CASE WHEN teaching_pos_max > teaching_pos_min THEN 10.0 * (teaching_pos_avg - teaching_pos_min) / (teaching_pos_max - teaching_pos_min) ELSE 0.0 END) - (CASE WHEN teaching_neg_max > teaching_neg_min THEN 10.0 * (teaching_neg_avg - teaching_neg_min) / (teaching_neg_max - teaching_neg_min) ELSE 0.0 END) + 3.0, 1.0), 5.0) AS teaching_quality,
       least(greatest((CASE WHEN reference_pos_max > reference_pos_min THEN 10.0 * (reference_pos_avg - reference_pos_min) / (reference_pos_max - reference_pos_min) ELSE 0.0 END) - (CASE WHEN reference_neg_max > reference_neg_min THEN 10.0 * (reference_neg_avg - reference_neg_min) / (reference_neg_max - reference_neg_min) ELSE 0.0 END) + 3.0, 1.0), 5.0) AS reference,
       least(greatest((CASE WHEN practice_pos_max > practice_pos_min THEN 10.0 * (practice_pos_avg - practice_pos_min) / (practice_pos_max - practice_pos_min) ELSE 0.0 END) - (CASE WHEN practice_neg_max > practice_neg_min THEN 10.0 * (practice_neg_avg - practice_neg_min) / (practice_neg_max - practice_neg_min) ELSE 0.0 END) + 3.0, 1.0), 5.0) AS practice,
       s.good, s.bad
FROM stats s
