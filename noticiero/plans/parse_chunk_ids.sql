-- Chunk ids split on '_p': valid when exactly two non-empty decimal parts that fit in bigint.
WITH ids AS (SELECT DISTINCT chunk_id FROM chunk_clusters),
parts AS (SELECT chunk_id, string_split(chunk_id, '_p') AS p FROM ids),
checked AS (
    SELECT chunk_id, p,
           (len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
            AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) AS valid
    FROM parts
)
SELECT chunk_id, valid,
       CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS article_id,
       CASE WHEN valid THEN CAST(CAST(p[2] AS BIGINT) AS INTEGER) END AS pos
FROM checked
