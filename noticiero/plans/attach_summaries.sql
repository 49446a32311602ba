-- Every article with its latest summary, '' when missing or null, and a failure flag.
WITH latest AS (
    SELECT article_id, summary,
           row_number() OVER (PARTITION BY article_id ORDER BY created_ts DESC, summary_id DESC) AS rn
    FROM article_summaries
)
SELECT a.article_id, a.title, a.link, a.date, a.text, a.category,
       coalesce(l.summary, '') AS summary, coalesce(l.summary, '') = '' AS failed
FROM news_articles a LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.article_id = a.article_id
