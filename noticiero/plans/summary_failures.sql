-- Summary calls per model split into ok, empty, missing, and rows carrying an error.
SELECT model, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) - count(*) FILTER (WHERE summary = '') - count(*) FILTER (WHERE summary IS NULL) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE summary = '') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE summary IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS with_error
FROM article_summaries GROUP BY model
