-- Importance class per label from the distinct articles of its valid chunk ids.
WITH ranked AS (
    SELECT chunk_id, cluster,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), cur AS (SELECT chunk_id, cluster, string_split(chunk_id, '_p') AS p FROM ranked WHERE rn = 1),
parsed AS (
    SELECT cluster,
           CASE WHEN len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
                     AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                THEN CAST(p[1] AS BIGINT) END AS article_id
    FROM cur
), counted AS (
    SELECT cluster, CAST(count(DISTINCT article_id) AS BIGINT) AS n_articles FROM parsed GROUP BY cluster
)
SELECT CAST(cluster AS INTEGER) AS cluster_id, n_articles,
       CASE WHEN cluster = -1 THEN 'ruido' WHEN n_articles >= 3 THEN 'alta'
            WHEN n_articles = 2 THEN 'media' ELSE 'baja' END AS importancia
FROM counted
