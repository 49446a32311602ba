-- Occurrences of each lower-cased letter/digit token per article.
WITH toks AS (
    SELECT article_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+')) AS token
    FROM news_articles WHERE text IS NOT NULL AND text <> ''
)
SELECT article_id, token, CAST(count(*) AS BIGINT) AS n FROM toks WHERE token <> '' GROUP BY article_id, token
