-- Outlets of each cluster of the latest labels: their articles, first date and turn.
WITH ranked AS (
    SELECT chunk_id, cluster,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), members AS (
    SELECT DISTINCT cluster, TRY_CAST(split_part(chunk_id, '_p', 1) AS BIGINT) AS article_id
    FROM ranked
    WHERE rn = 1 AND cluster <> -1 AND regexp_full_match(chunk_id, '[0-9]+_p[0-9]+')
      AND TRY_CAST(split_part(chunk_id, '_p', 2) AS BIGINT) IS NOT NULL
), dated AS (
    SELECT article_id, lower(regexp_extract(link, '://([^/?#:]*)', 1)) AS outlet,
           coalesce(try_strptime(substr(date, 6), '%d %b %Y %H:%M:%S %z')::TIMESTAMPTZ,
                    try_strptime(replace(date, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMPTZ) AS published
    FROM news_articles
), per AS (
    SELECT cluster, outlet, count(*) AS articles, min(published) AS first_published
    FROM members JOIN dated USING (article_id) GROUP BY cluster, outlet
)
SELECT CAST(cluster AS INTEGER) AS cluster_id, outlet, articles, first_published AT TIME ZONE 'UTC' AS first_published,
       CASE WHEN first_published IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY cluster ORDER BY first_published NULLS LAST) AS INTEGER) END AS turn
FROM per
