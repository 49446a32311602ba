-- The two largest non-noise clusters with members ordered by (article_id, pos), invalid ids last.
WITH ranked AS (
    SELECT chunk_id, cluster,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), cur AS (SELECT chunk_id, cluster, string_split(chunk_id, '_p') AS p FROM ranked WHERE rn = 1),
parsed AS (
    SELECT chunk_id, cluster,
           (len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
            AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) AS valid, p
    FROM cur WHERE cluster <> -1
), keyed AS (
    SELECT chunk_id, cluster, valid,
           CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS article_id,
           CASE WHEN valid THEN CAST(p[2] AS BIGINT) END AS pos
    FROM parsed
)
SELECT CAST(cluster AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size,
       list(chunk_id ORDER BY (NOT valid), article_id, pos, chunk_id) AS articulos_incluidos
FROM keyed GROUP BY cluster
ORDER BY size DESC, cluster_id ASC
LIMIT 2
