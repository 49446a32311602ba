-- Silhouette, Calinski-Harabasz and Davies-Bouldin of the latest labels on normalized vectors.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_ts DESC) AS rn
    FROM chunk_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
), cur_vec AS (SELECT chunk_id, CAST(embedding AS DOUBLE[]) AS e FROM ok WHERE rn = 1), normed AS (
    SELECT chunk_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS n FROM cur_vec
), unit AS (
    SELECT chunk_id, CAST(CAST(CASE WHEN n > 0 THEN list_transform(e, lambda x: x / n) ELSE e END AS FLOAT[]) AS DOUBLE[]) AS e
    FROM normed
), ranked AS (
    SELECT chunk_id, cluster,
           row_number() OVER (PARTITION BY chunk_id ORDER BY assigned_ts DESC, cluster DESC) AS rn
    FROM chunk_clusters
), cur AS (SELECT chunk_id, cluster, string_split(chunk_id, '_p') AS p FROM ranked WHERE rn = 1),
labels AS (
    SELECT chunk_id, CAST(cluster AS INTEGER) AS cluster, valid,
           CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS article_id,
           CASE WHEN valid THEN CAST(CAST(p[2] AS BIGINT) AS INTEGER) END AS pos
    FROM (SELECT *, (len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
                     AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) AS valid
          FROM cur)
), pts AS (
    SELECT u.chunk_id AS id, u.e, l.cluster AS label FROM unit u JOIN labels l USING (chunk_id)
), dist AS (
    SELECT a.id, a.label AS own, b.label,
           sqrt(list_sum(list_transform(generate_series(1, 64), lambda i: (a.e[i] - b.e[i]) * (a.e[i] - b.e[i])))) AS d
    FROM pts a JOIN pts b ON a.id <> b.id
), per AS (SELECT id, own, label, avg(d) AS m FROM dist GROUP BY ALL),
ab AS (
    SELECT id, max(CASE WHEN label = own THEN m END) AS a, min(CASE WHEN label <> own THEN m END) AS b
    FROM per GROUP BY id
), sil AS (
    SELECT avg(CASE WHEN ab.a IS NULL OR ab.b IS NULL THEN 0 ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END) AS s
    FROM pts LEFT JOIN ab USING (id)
), elems AS (
    SELECT p.id, p.label, i, p.e[i] AS x FROM pts p CROSS JOIN generate_series(1, 64) g(i)
), cent AS (SELECT label, i, avg(x) AS c FROM elems GROUP BY ALL),
overall AS (SELECT i, avg(x) AS c FROM elems GROUP BY i),
sizes AS (SELECT label, count(*) AS n FROM pts GROUP BY label),
w AS (SELECT sum((e.x - c.c) * (e.x - c.c)) AS w FROM elems e JOIN cent c USING (label, i)),
bb AS (SELECT sum(s.n * (c.c - o.c) * (c.c - o.c)) AS b FROM cent c JOIN overall o USING (i) JOIN sizes s USING (label)),
spread AS (
    SELECT label, avg(d) AS s FROM (
        SELECT e.id, e.label, sqrt(sum((e.x - c.c) * (e.x - c.c))) AS d
        FROM elems e JOIN cent c USING (label, i) GROUP BY e.id, e.label) GROUP BY label
), cdist AS (
    SELECT a.label AS li, b.label AS lj, sqrt(sum((a.c - b.c) * (a.c - b.c))) AS d
    FROM cent a JOIN cent b ON a.i = b.i AND a.label <> b.label GROUP BY a.label, b.label
), db AS (
    SELECT avg(r) AS v FROM (
        SELECT c.li, max((si.s + sj.s) / c.d) AS r
        FROM cdist c JOIN spread si ON si.label = c.li JOIN spread sj ON sj.label = c.lj GROUP BY c.li)
), counts AS (
    SELECT count(*) AS n, count(DISTINCT label) AS k, count(DISTINCT label) FILTER (WHERE label <> -1) AS kc FROM pts
)
SELECT CAST(n AS BIGINT) AS points, CAST(kc AS BIGINT) AS n_clusters,
       CASE WHEN kc >= 2 THEN (SELECT s FROM sil) END AS silhouette,
       CASE WHEN kc >= 2 THEN ((SELECT b FROM bb) / (k - 1)) / ((SELECT w FROM w) / (n - k)) END AS calinski_harabasz,
       CASE WHEN kc >= 2 THEN (SELECT v FROM db) END AS davies_bouldin
FROM counts
