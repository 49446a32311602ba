-- Distinct (chunk_id, article_id) with the parent article's title and link ('#' when null).
WITH pairs AS (SELECT DISTINCT chunk_id, article_id FROM chunk_vectors)
SELECT p.chunk_id, p.article_id, a.title, coalesce(a.link, '#') AS link
FROM pairs p JOIN news_articles a ON a.article_id = p.article_id
