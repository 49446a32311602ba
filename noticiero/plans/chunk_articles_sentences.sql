-- Overlapping chunks of whole sentences, 500 to 1000 characters, walked sentence by sentence.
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
)
SELECT chunk_id, article_id, pos, texto FROM chunks
