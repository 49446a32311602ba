-- Unordered pairs of normalized current vectors with cosine at least 0.85.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_ts DESC) AS rn
    FROM chunk_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
), cur_vec AS (SELECT chunk_id, CAST(embedding AS DOUBLE[]) AS e FROM ok WHERE rn = 1), normed AS (
    SELECT chunk_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS n FROM cur_vec
), unit AS (
    SELECT chunk_id, CAST(CAST(CASE WHEN n > 0 THEN list_transform(e, lambda x: x / n) ELSE e END AS FLOAT[]) AS DOUBLE[]) AS e
    FROM normed
), pairs AS (
    SELECT a.chunk_id AS id_a, b.chunk_id AS id_b,
           list_sum(list_transform(generate_series(1, 64), lambda i: a.e[i] * b.e[i])) AS cosine
    FROM unit a JOIN unit b ON a.chunk_id < b.chunk_id
)
SELECT id_a, id_b, cosine FROM pairs WHERE cosine >= 0.85
