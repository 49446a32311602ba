-- Last version of each link, with its first article, its number of versions and of text changes.
WITH versions AS (
    SELECT *, row_number() OVER w AS v, lag(text) OVER w AS before, first_value(article_id) OVER w AS first_id,
           count(*) OVER (PARTITION BY link) AS n
    FROM news_articles WINDOW w AS (PARTITION BY link ORDER BY scrape_id, seq, article_id)
), changes AS (
    SELECT link, count(*) FILTER (v > 1 AND text <> before) AS text_changes FROM versions GROUP BY link
)
SELECT v.link, v.article_id, v.first_id AS first_article_id, v.n AS versions, c.text_changes, v.title, v.date, v.category, v.text
FROM versions v JOIN changes c USING (link) WHERE v.v = v.n
