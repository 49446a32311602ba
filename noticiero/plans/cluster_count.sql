-- Clusters other than noise, noise points and points of the latest labels.
WITH ranked AS (
    SELECT chunk_id, cluster,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), cur AS (SELECT chunk_id, cluster FROM ranked WHERE rn = 1)
SELECT CAST(count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS BIGINT) AS n_clusters,
       CAST(count(*) FILTER (WHERE cluster = -1) AS BIGINT) AS noise_points,
       CAST(count(*) AS BIGINT) AS points,
       count(DISTINCT cluster) FILTER (WHERE cluster <> -1) >= 2 AS metrics_available
FROM cur
