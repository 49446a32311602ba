-- Kept entries with the text of the latest usable page of their link; numbers keep their gaps.
WITH el AS (
    SELECT response_id, fetched_ts, i - 1 AS pos, content_elements[i] AS e
    FROM (SELECT response_id, fetched_ts, content_elements,
                 generate_subscripts(content_elements, 1) AS i
          FROM section_responses
          WHERE http_status = 200 AND content_elements IS NOT NULL)
), api_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY e.display_date DESC NULLS LAST, pos) AS rank
    FROM el
    WHERE e.taxonomy_section = '/politica'
      AND e.website_url IS NOT NULL AND e.headlines IS NOT NULL AND e.headlines.basic IS NOT NULL
), api AS (
    SELECT f.feed_id, f.feed_order, r.fetched_ts AS ts, r.response_id AS unit, r.rank AS item,
           r.e.headlines.basic AS title,
           'https://portal-sur.example/' || regexp_replace(r.e.website_url, '^/+', '') AS link,
           coalesce(r.e.last_updated_date, '') AS date, 'Política' AS category
    FROM api_ranked r CROSS JOIN (SELECT * FROM feeds WHERE kind = 'api' AND active) f
    WHERE r.rank BETWEEN 1 AND 50
), rss AS (
    SELECT DISTINCT i.feed_id, f.feed_order, i.poll_ts AS ts, i.poll_id AS unit, i.item_pos AS item, i.title, i.link,
           coalesce(i.published, i.updated, '') AS date,
           CASE WHEN i.categories IS NOT NULL AND len(i.categories) >= 1 AND i.categories[1] IS NOT NULL
                THEN i.categories[1] ELSE 'Sin categoría' END AS category
    FROM feed_items i JOIN feeds f ON f.feed_id = i.feed_id AND f.active AND f.kind = 'rss'
    WHERE i.title IS NOT NULL AND i.link IS NOT NULL
), entries AS (
    SELECT * FROM api UNION ALL SELECT * FROM rss
), kept AS (
    SELECT row_number() OVER (ORDER BY feed_order, ts, unit, item) AS id, *
    FROM entries WHERE category IN ('Política', 'Economía', 'Sociedad', 'Sin categoría')
),
src AS (
    SELECT page_id, link, html FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY fetched_ts DESC, page_id DESC) AS rn FROM article_pages WHERE http_status = 200 AND html IS NOT NULL) WHERE rn = 1
), t1 AS (
    SELECT page_id, link, html,
           regexp_replace(
             regexp_replace(
               regexp_replace(
                 regexp_replace(
                   regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                 '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'),
               '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
             '(?is)<nav\b[^>]*>.*?</nav\s*>', '', 'g'),
           '(?is)<footer\b[^>]*>.*?</footer\s*>', '', 'g') AS body
    FROM src
), t2 AS (
    SELECT page_id, link, html,
           CASE WHEN regexp_matches(body, '(?is)<article\b[^>]*>.*?</article\s*>')
                THEN regexp_extract(body, '(?is)<article\b[^>]*>(.*?)</article\s*>', 1) ELSE body END AS body
    FROM t1
), t3 AS (
    SELECT page_id, link, html,
           regexp_replace(
             regexp_replace(
               regexp_replace(body, '(?is)<h1\b[^>]*>.*?</h1\s*>', '', 'g'),
             '(?i)<p\b[^>]*>|</p\s*>|<br\s*/?>', chr(10), 'g'),
           '(?s)<[^>]*>', '', 'g') AS body
    FROM t2
), t4 AS (
    SELECT page_id, link, html,
           replace(replace(replace(replace(replace(replace(replace(body,
             '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&copy;', '©'), '&middot;', '·'),
             '&amp;', '&') AS body
    FROM t3
), t5 AS (
    SELECT page_id, link, html,
           regexp_replace(regexp_replace(body, '[ \t]+', ' ', 'g'), '[ \t]*\n[ \t\n]*', chr(10), 'g') AS body
    FROM t4
), page_text AS (
SELECT page_id, link,
       regexp_replace(body, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g') AS text
FROM t5
)
SELECT CAST(k.id AS BIGINT) AS id, k.title, k.link, k.date, p.text, k.category
FROM kept k JOIN page_text p ON p.link = k.link
