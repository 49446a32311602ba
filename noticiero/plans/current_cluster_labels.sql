-- One label per chunk id: the row with the latest assigned_ts, ties to the larger cluster.
WITH ranked AS (
    SELECT chunk_id, cluster, run_id,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), parts AS (
    SELECT chunk_id, cluster, run_id, string_split(chunk_id, '_p') AS p FROM ranked WHERE rn = 1
)
SELECT chunk_id, CAST(cluster AS INTEGER) AS cluster, run_id,
       (len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
        AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) AS valid
FROM parts
