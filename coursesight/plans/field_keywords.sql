-- Title and headline terms of each Korean course row whose plain TF-IDF reaches 1.5, best first.
WITH kept AS (
    SELECT row_number() OVER () AS rid, id, title, headline
    FROM (SELECT DISTINCT id, title, headline FROM courses WHERE language = 'Korean')),
n AS (SELECT count(*) AS n FROM kept),
words AS (
    SELECT unnest(list_filter(regexp_split_to_array(coalesce(title, '') || ' ' || coalesce(headline, ''), '\s+'),
                              lambda x: x <> '')) AS w
    FROM kept),
vocab AS (SELECT DISTINCT w FROM words),
prefixes AS (SELECT w, substring(w, 1, CAST(i AS INTEGER)) AS p FROM vocab, unnest(range(1, length(w) + 1)) AS t(i)),
best AS (
    SELECT w, arg_max(m.surface, length(m.surface)) AS surface, arg_max(m.tag, length(m.surface)) AS tag
    FROM prefixes JOIN morphemes m ON m.surface = prefixes.p GROUP BY w),
title_words AS (
    SELECT rid, unnest(list_filter(regexp_split_to_array(coalesce(title, ''), '\s+'), lambda x: x <> '')) AS w FROM kept),
title_toks AS (
    SELECT rid, b.surface AS term FROM title_words JOIN best b USING (w)
    WHERE b.tag IN ('NNG', 'MAG', 'VV', 'SL', 'VA')),
title_tf AS (SELECT rid, term, count(*) AS tf FROM title_toks GROUP BY rid, term),
title_vocab AS (
    SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term) AS rank
    FROM title_tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 100),
title_df AS (SELECT term, count(*) AS df FROM title_tf GROUP BY term),
title_w AS (
    SELECT t.rid, t.term, v.rank, t.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS w
    FROM title_tf t JOIN title_vocab v USING (term) JOIN title_df d USING (term) CROSS JOIN n),
title_kw AS (
    SELECT rid, list(term ORDER BY w DESC, rank) AS keywords FROM title_w WHERE round(w, 6) >= 1.5 GROUP BY rid),
headline_words AS (
    SELECT rid, unnest(list_filter(regexp_split_to_array(coalesce(headline, ''), '\s+'), lambda x: x <> '')) AS w FROM kept),
headline_toks AS (
    SELECT rid, b.surface AS term FROM headline_words JOIN best b USING (w)
    WHERE b.tag IN ('NNG', 'MAG', 'VV', 'SL', 'VA')),
headline_tf AS (SELECT rid, term, count(*) AS tf FROM headline_toks GROUP BY rid, term),
headline_vocab AS (
    SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term) AS rank
    FROM headline_tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 100),
headline_df AS (SELECT term, count(*) AS df FROM headline_tf GROUP BY term),
headline_w AS (
    SELECT t.rid, t.term, v.rank, t.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS w
    FROM headline_tf t JOIN headline_vocab v USING (term) JOIN headline_df d USING (term) CROSS JOIN n),
headline_kw AS (
    SELECT rid, list(term ORDER BY w DESC, rank) AS keywords FROM headline_w WHERE round(w, 6) >= 1.5 GROUP BY rid)
SELECT k.id, coalesce(t.keywords, []) AS title_keywords, coalesce(h.keywords, []) AS headline_keywords
FROM kept k LEFT JOIN title_kw t ON t.rid = k.rid LEFT JOIN headline_kw h ON h.rid = k.rid
