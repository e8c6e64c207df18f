-- Five heaviest tags per user (ties: first (seq, slot), then tag); the group with the smallest first seq.
WITH tags AS (
    SELECT * FROM (
        -- Five tags per English course: topic terms first (keyword order), then by TF-IDF of the keyword as written.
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
        rows AS (
            SELECT id, category, subcategory, regexp_split_to_array(lower(concat_ws(' ', title, headline)), '\s+') AS parts
            FROM courses WHERE language = 'English'),
        toks AS (SELECT id, category, subcategory, unnest(parts) AS tok, generate_subscripts(parts, 1) AS i FROM rows),
        kept AS (
            SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY category, subcategory, i) AS pos
            FROM toks, stop WHERE tok <> '' AND NOT list_contains(stop.words, tok)),
        candidates AS (
            SELECT id, list(tok ORDER BY pos) AS keywords
            FROM (SELECT id, tok, min(pos) AS pos FROM kept GROUP BY id, tok) GROUP BY id),
        cleaned AS (
            SELECT id, trim(regexp_replace(k, '[0-9&\-()\x{0600}-\x{06FF}]', '', 'g')) AS k, i
            FROM (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS i FROM candidates)),
        docs AS (
            SELECT c.id, coalesce(list(k ORDER BY pos) FILTER (WHERE k IS NOT NULL), []) AS keywords
            FROM candidates c LEFT JOIN (
                SELECT id, k, min(i) AS pos FROM cleaned WHERE k <> '' GROUP BY id, k) d USING (id)
            GROUP BY c.id),
        terms AS (
            SELECT id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pN_]{2,}')) AS term FROM docs),
        tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY id, term),
        df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
        n AS (SELECT count(*) AS n FROM docs),
        raw AS (SELECT id, term, tf * (ln((n.n + 1.0) / (df.df + 1.0)) + 1.0) AS w FROM tf JOIN df USING (term) CROSS JOIN n),
        weights AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw),
        kw AS (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS pos FROM docs),
        scored AS (
            SELECT kw.id, kw.k, kw.pos, t.term IS NOT NULL AS in_dict, coalesce(w.weight, 0.0) AS score
            FROM kw
            LEFT JOIN (SELECT DISTINCT term FROM topic_terms WHERE language = 'en') t ON t.term = kw.k
            LEFT JOIN weights w ON w.id = kw.id AND w.term = kw.k),
        ranked AS (
            SELECT id, k, row_number() OVER (
                PARTITION BY id ORDER BY NOT in_dict, CASE WHEN in_dict THEN 0.0 ELSE -round(score, 6) END, pos) AS rk
            FROM scored)
        SELECT d.id,
               max(k) FILTER (WHERE rk = 1) AS topword1, max(k) FILTER (WHERE rk = 2) AS topword2,
               max(k) FILTER (WHERE rk = 3) AS topword3, max(k) FILTER (WHERE rk = 4) AS topword4,
               max(k) FILTER (WHERE rk = 5) AS topword5
        FROM docs d LEFT JOIN ranked r ON r.id = d.id
        GROUP BY d.id
    )
    UNION ALL
    SELECT * FROM (
        -- Five tags per Korean course: Korean topic terms first, then by TF-IDF of the keyword as written.
        WITH rows AS (SELECT id, category, subcategory, title, headline FROM courses WHERE language = 'Korean'),
        fields AS (
            SELECT id, category, subcategory, 1 AS f, title AS text FROM rows
            UNION ALL
            SELECT id, category, subcategory, 2 AS f, headline AS text FROM rows),
        split AS (
            SELECT *, list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'), lambda x: x <> '') AS parts FROM fields),
        words AS (SELECT id, category, subcategory, f, unnest(parts) AS w, generate_subscripts(parts, 1) AS i FROM split),
        vocab AS (SELECT DISTINCT w FROM words),
        prefixes AS (SELECT w, substring(w, 1, CAST(i AS INTEGER)) AS p FROM vocab, unnest(range(1, length(w) + 1)) AS t(i)),
        best AS (
            SELECT w, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
            FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY w),
        toks AS (
            SELECT id, category, subcategory, f, 1 AS g, i, b.surface AS tok
            FROM words JOIN best b USING (w) WHERE b.tag IN ('NNG', 'NP')
            UNION ALL
            SELECT id, category, subcategory, f, 2 AS g, i, w AS tok FROM words WHERE regexp_full_match(w, '\pL+')),
        ordered AS (
            SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY category, subcategory, f, g, i) AS pos FROM toks),
        candidates AS (
            SELECT id, list(tok ORDER BY pos) AS keywords
            FROM (SELECT id, tok, min(pos) AS pos FROM ordered GROUP BY id, tok) GROUP BY id),
        docs AS (
            SELECT c.id, coalesce(list(k ORDER BY pos) FILTER (WHERE k IS NOT NULL), []) AS keywords
            FROM candidates c LEFT JOIN (
                SELECT id, k, min(i) AS pos
                FROM (SELECT id, trim(unnest(keywords)) AS k, generate_subscripts(keywords, 1) AS i FROM candidates)
                WHERE k <> '' GROUP BY id, k) d USING (id)
            GROUP BY c.id),
        terms AS (
            SELECT id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pN_]{2,}')) AS term FROM docs),
        tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY id, term),
        df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
        n AS (SELECT count(*) AS n FROM docs),
        raw AS (SELECT id, term, tf * (ln((n.n + 1.0) / (df.df + 1.0)) + 1.0) AS w FROM tf JOIN df USING (term) CROSS JOIN n),
        weights AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw),
        kw AS (SELECT id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS pos FROM docs),
        scored AS (
            SELECT kw.id, kw.k, kw.pos, t.term IS NOT NULL AS in_dict, coalesce(w.weight, 0.0) AS score
            FROM kw
            LEFT JOIN (SELECT DISTINCT term FROM topic_terms WHERE language = 'ko') t ON t.term = kw.k
            LEFT JOIN weights w ON w.id = kw.id AND w.term = kw.k),
        ranked AS (
            SELECT id, k, row_number() OVER (
                PARTITION BY id ORDER BY NOT in_dict, CASE WHEN in_dict THEN 0.0 ELSE -round(score, 6) END, pos) AS rk
            FROM scored)
        SELECT d.id,
               max(k) FILTER (WHERE rk = 1) AS topword1, max(k) FILTER (WHERE rk = 2) AS topword2,
               max(k) FILTER (WHERE rk = 3) AS topword3, max(k) FILTER (WHERE rk = 4) AS topword4,
               max(k) FILTER (WHERE rk = 5) AS topword5
        FROM docs d LEFT JOIN ranked r ON r.id = d.id
        GROUP BY d.id
    )),
kept AS (
    SELECT e.seq, e.user_id, e.platform, e.name, t.topword1, t.topword2, t.topword3, t.topword4, t.topword5
    FROM enrolments e JOIN tags t ON t.id = e.lecture_id
    WHERE e.platform = 'udemy'),
slots AS (
    SELECT user_id, platform, name, seq, 1 AS slot, topword1 AS tag, 3.0 AS w FROM kept
    UNION ALL SELECT user_id, platform, name, seq, 2, topword2, 2.5 FROM kept
    UNION ALL SELECT user_id, platform, name, seq, 3, topword3, 2.0 FROM kept
    UNION ALL SELECT user_id, platform, name, seq, 4, topword4, 1.5 FROM kept
    UNION ALL SELECT user_id, platform, name, seq, 5, topword5, 1.0 FROM kept),
totals AS (
    SELECT user_id, platform, name, tag, sum(w) AS weight, min(seq * 10 + slot) AS first
    FROM slots WHERE tag IS NOT NULL GROUP BY user_id, platform, name, tag),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, platform, name ORDER BY weight DESC, first, tag) AS rk
    FROM totals),
groups AS (SELECT user_id, platform, name, min(seq) AS first_seq FROM kept GROUP BY user_id, platform, name),
profiles AS (
    SELECT g.user_id, g.platform, g.name, g.first_seq,
           max(r.tag) FILTER (WHERE r.rk = 1) AS topword1, max(r.tag) FILTER (WHERE r.rk = 2) AS topword2,
           max(r.tag) FILTER (WHERE r.rk = 3) AS topword3, max(r.tag) FILTER (WHERE r.rk = 4) AS topword4,
           max(r.tag) FILTER (WHERE r.rk = 5) AS topword5
    FROM groups g
    LEFT JOIN ranked r ON r.user_id = g.user_id AND r.platform = g.platform AND r.name = g.name
    GROUP BY g.user_id, g.platform, g.name, g.first_seq),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_seq) AS rn FROM profiles)
SELECT user_id, platform, name, topword1, topword2, topword3, topword4, topword5 FROM best WHERE rn = 1
