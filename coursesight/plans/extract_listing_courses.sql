-- Course items of the page data embedded in listing pages, each with the href of its course card.
WITH pages AS (
    SELECT page_id, html,
           CASE WHEN regexp_matches(html, '(?is)<script\b[^>]*\bid\s*=\s*["'']__NEXT_DATA__["''][^>]*>(.*?)</script>') THEN regexp_extract(html, '(?is)<script\b[^>]*\bid\s*=\s*["'']__NEXT_DATA__["''][^>]*>(.*?)</script>', 1) END AS script
    FROM listing_html),
parsed AS (SELECT page_id, script FROM pages WHERE script IS NOT NULL AND json_valid(script)),
items AS (
    SELECT page_id, unnest(CAST(json_extract(script, '$.props.pageProps.dehydratedState.queries[1].state.data.data.items') AS JSON[])) AS it
    FROM parsed WHERE json_type(script, '$.props.pageProps.dehydratedState.queries[1].state.data.data.items') = 'ARRAY'),
anchors AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?is)<a\b[^>]*>')) AS tag,
           generate_subscripts(regexp_extract_all(html, '(?is)<a\b[^>]*>'), 1) AS i
    FROM listing_html),
attrs AS (
    SELECT page_id, i,
           coalesce(nullif(regexp_extract(tag, '(?is)\sclass\s*=\s*"([^"]*)"', 1), ''),
                    regexp_extract(tag, '(?is)\sclass\s*=\s*''([^'']*)''', 1)) AS cls,
           CASE WHEN regexp_matches(tag, '(?is)\shref\s*=\s*"([^"]*)"')
                THEN regexp_extract(tag, '(?is)\shref\s*=\s*"([^"]*)"', 1)
                WHEN regexp_matches(tag, '(?is)\shref\s*=\s*''([^'']*)''')
                THEN regexp_extract(tag, '(?is)\shref\s*=\s*''([^'']*)''', 1) END AS href
    FROM anchors),
cards AS (
    SELECT page_id, i, href, regexp_replace(href, '[?#].*$', '') AS path
    FROM attrs WHERE list_contains(string_split_regex(trim(cls), '\s+'), 'course_card_front'))
SELECT i.page_id,
       TRY_CAST(json_extract(it, '$.course.id') AS BIGINT) AS course_id,
       (SELECT c.href FROM cards c
        WHERE c.page_id = i.page_id AND c.path = '/course/' || json_extract_string(it, '$.course.slug')
        ORDER BY c.i LIMIT 1) AS course_link,
       json_extract_string(it, '$.course.slug') AS slug,
       json_extract_string(it, '$.course.title') AS title,
       TRY_CAST(json_extract(it, '$.course.reviewCount') AS BIGINT) AS review_count,
       TRY_CAST(json_extract(it, '$.course.star') AS DOUBLE) AS star_rating,
       json_extract_string(it, '$.course.metadata.level') AS level,
       coalesce(array_to_string(TRY_CAST(json_extract(it, '$.course.metadata.skills') AS VARCHAR[]), ', '), '') AS skills,
       TRY_CAST(json_extract(it, '$.instructor.id') AS BIGINT) AS instructor_id,
       json_extract_string(it, '$.instructor.name') AS instructor_name,
       TRY_CAST(json_extract(it, '$.listPrice.payPrice') AS DOUBLE) AS pay_price
FROM items i
