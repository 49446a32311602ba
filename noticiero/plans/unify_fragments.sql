-- Per (cluster, article): its chunks' sentences in order, first occurrence kept, joined by spaces.
WITH RECURSIVE sent AS (
    SELECT article_id, CAST(i - 1 AS INTEGER) AS pos, ss[i] AS sentence
    FROM (SELECT article_id, ss, generate_subscripts(ss, 1) AS i
          FROM (SELECT article_id,
                       list_filter(
                         list_transform(
                           string_split(regexp_replace(text, '([.!?…])[ \t\r\n]+', '\1' || chr(1), 'g'), chr(1)),
                           lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')),
                         lambda s: s <> '') AS ss
                FROM news_articles WHERE text IS NOT NULL AND text <> ''))
), walk AS (
    SELECT article_id, pos, sentence AS cur, sentence AS last, CAST(NULL AS VARCHAR) AS emitted, 0 AS n
    FROM sent WHERE pos = 0
    UNION ALL
    SELECT w.article_id, s.pos,
           CASE WHEN length(w.cur) + 1 + length(s.sentence) > 1000 AND length(w.cur) >= 500
                THEN CASE WHEN length(w.last) + 1 + length(s.sentence) <= 1000
                          THEN w.last || ' ' || s.sentence ELSE s.sentence END
                ELSE w.cur || ' ' || s.sentence END,
           s.sentence,
           CASE WHEN length(w.cur) + 1 + length(s.sentence) > 1000 AND length(w.cur) >= 500 THEN w.cur END,
           w.n + CASE WHEN length(w.cur) + 1 + length(s.sentence) > 1000 AND length(w.cur) >= 500 THEN 1 ELSE 0 END
    FROM walk w JOIN sent s ON s.article_id = w.article_id AND s.pos = w.pos + 1
), emitted AS (
    SELECT article_id, n - 1 AS n, emitted AS texto FROM walk WHERE emitted IS NOT NULL
    UNION ALL
    SELECT article_id, n, cur FROM (
        SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY pos DESC) AS rn FROM walk) WHERE rn = 1
), chunks AS (
    SELECT CAST(article_id AS VARCHAR) || '_p' || CAST(n AS VARCHAR) AS chunk_id, article_id,
           CAST(n AS INTEGER) AS pos, texto
    FROM emitted WHERE length(regexp_replace(texto, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')) >= 400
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
), members AS (
    SELECT l.cluster, l.article_id, l.pos AS cpos, l.chunk_id, coalesce(c.texto, '') AS texto
    FROM labels l LEFT JOIN chunks c ON c.chunk_id = l.chunk_id
    WHERE l.valid AND l.cluster <> -1
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY cluster, article_id ORDER BY cpos, chunk_id) AS ord FROM members
), sents AS (
    SELECT cluster, article_id, ord, i AS spos, ss[i] AS sentence
    FROM (SELECT cluster, article_id, ord, ss, generate_subscripts(ss, 1) AS i
          FROM (SELECT cluster, article_id, ord,
                       list_filter(list_transform(
                           string_split(regexp_replace(texto, '([.!?…])[ \t\r\n]+', '\1' || chr(1), 'g'), chr(1)),
                           lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')), lambda s: s <> '') AS ss
                FROM ordered))
), firsts AS (
    SELECT cluster, article_id, sentence, min(ord * 1000000 + spos) AS o FROM sents GROUP BY ALL
), joined AS (
    SELECT cluster, article_id, string_agg(sentence, ' ' ORDER BY o) AS t FROM firsts GROUP BY ALL
)
SELECT g.cluster, g.article_id, coalesce(j.t, '') AS texto_refinado
FROM (SELECT DISTINCT cluster, article_id FROM members) g LEFT JOIN joined j USING (cluster, article_id)
