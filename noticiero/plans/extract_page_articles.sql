-- Title and main text of each fetched page (status 200, html present) by a fixed regex chain.
WITH src AS (
    SELECT page_id, link, html FROM article_pages WHERE http_status = 200 AND html IS NOT NULL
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
)
SELECT page_id, link,
       regexp_replace(CASE WHEN regexp_matches(html, '(?is)<title\b[^>]*>.*?</title\s*>')
                           THEN regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1)
                           WHEN regexp_matches(html, '(?is)<h1\b[^>]*>.*?</h1\s*>')
                           THEN regexp_extract(html, '(?is)<h1\b[^>]*>(.*?)</h1\s*>', 1) END,
                      '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g') AS title,
       regexp_replace(body, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g') AS text
FROM t5
