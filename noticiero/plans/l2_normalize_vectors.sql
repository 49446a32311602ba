-- Current vectors divided by their Euclidean norm (double); zero vectors stay zero.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_ts DESC) AS rn
    FROM chunk_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
), cur AS (
    SELECT chunk_id, CAST(embedding AS DOUBLE[]) AS e FROM ok WHERE rn = 1
), normed AS (
    SELECT chunk_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS n FROM cur
)
SELECT chunk_id,
       CAST(CASE WHEN n > 0 THEN list_transform(e, lambda x: x / n) ELSE e END AS FLOAT[]) AS embedding
FROM normed
