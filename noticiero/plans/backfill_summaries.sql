-- Landed summaries; where there is none, the first sentence of the text, or '' if it has no sentence.
WITH latest AS (
    SELECT article_id, summary,
           row_number() OVER (PARTITION BY article_id ORDER BY created_ts DESC, summary_id DESC) AS rn
    FROM article_summaries
), attached AS (
    SELECT a.article_id, a.title, coalesce(l.summary, '') AS landed,
           list_filter(
             list_transform(
               string_split(regexp_replace(a.text, '([.!?…])[ \t\r\n]+', '\1' || chr(1), 'g'), chr(1)),
               lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')),
             lambda s: s <> '')[1] AS lead
    FROM news_articles a LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.article_id = a.article_id
)
SELECT article_id, title, CASE WHEN landed <> '' THEN landed ELSE coalesce(lead, '') END AS summary,
       CASE WHEN landed <> '' THEN 'landed' WHEN lead IS NULL THEN 'failed' ELSE 'model' END AS source
FROM attached
