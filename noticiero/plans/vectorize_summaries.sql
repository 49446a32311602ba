-- 256-wide signed md5 bucket counts of each article's latest summary tokens, unit length.
WITH latest AS (
    SELECT article_id, summary,
           row_number() OVER (PARTITION BY article_id ORDER BY created_ts DESC, summary_id DESC) AS rn
    FROM article_summaries
), texts AS (
    SELECT a.article_id, coalesce(l.summary, '') AS t
    FROM news_articles a LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.article_id = a.article_id
), toks AS (
    SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(t), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS token
    FROM texts
), buckets AS (
    SELECT article_id, CAST(CAST('0x' || substr(md5(token), 1, 8) AS UBIGINT) % 256 AS INTEGER) AS bucket,
           CASE WHEN CAST('0x' || substr(md5(token), 9, 1) AS INTEGER) % 2 = 0 THEN 1 ELSE -1 END AS sgn
    FROM toks
), sums AS (
    SELECT article_id, bucket, CAST(sum(sgn) AS DOUBLE) AS v FROM buckets GROUP BY ALL
), norms AS (
    SELECT article_id, sqrt(sum(v * v)) AS nrm FROM sums GROUP BY ALL
), grid AS (
    SELECT article_id, CAST(r.range AS INTEGER) AS bucket FROM texts CROSS JOIN range(256) r
), vectors AS (
    SELECT g.article_id,
           CAST(list(CASE WHEN n.nrm > 0 THEN coalesce(s.v, 0) / n.nrm ELSE 0 END ORDER BY g.bucket) AS FLOAT[]) AS embedding
    FROM grid g LEFT JOIN sums s USING (article_id, bucket) LEFT JOIN norms n USING (article_id)
    GROUP BY ALL
)
SELECT article_id, embedding FROM vectors
