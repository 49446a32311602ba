-- Latest 64-wide, non-null embedding per chunk id.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_ts DESC) AS rn
    FROM chunk_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
)
SELECT chunk_id, article_id, model, embedding FROM ok WHERE rn = 1
