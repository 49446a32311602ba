-- Violations of the key, not-null and reference constraints of the articles and summaries tables.
WITH art_keys AS (SELECT article_id AS id, count(*) OVER (PARTITION BY article_id) AS c FROM news_articles),
sum_keys AS (SELECT article_id, count(*) OVER (PARTITION BY article_id) AS c FROM article_summaries)
SELECT 'articles' AS table_name, 'key_repeated' AS check_name,
       CAST((SELECT count(*) FROM art_keys WHERE id IS NOT NULL AND c > 1) AS BIGINT) AS violations
UNION ALL SELECT 'articles', 'title_null', CAST((SELECT count(*) FROM news_articles WHERE title IS NULL) AS BIGINT)
UNION ALL SELECT 'articles', 'text_null', CAST((SELECT count(*) FROM news_articles WHERE text IS NULL) AS BIGINT)
UNION ALL SELECT 'summaries', 'key_repeated',
       CAST((SELECT count(*) FROM sum_keys WHERE article_id IS NOT NULL AND c > 1) AS BIGINT)
UNION ALL SELECT 'summaries', 'summary_null', CAST((SELECT count(*) FROM article_summaries WHERE summary IS NULL) AS BIGINT)
UNION ALL SELECT 'summaries', 'key_null', CAST((SELECT count(*) FROM article_summaries WHERE article_id IS NULL) AS BIGINT)
UNION ALL SELECT 'summaries', 'reference_missing',
       CAST((SELECT count(*) FROM article_summaries s
             WHERE s.article_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM news_articles a WHERE a.article_id = s.article_id)) AS BIGINT)
