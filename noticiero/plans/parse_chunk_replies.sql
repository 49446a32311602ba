-- Parts of each article's latest chunker reply, stripped, at least 400 characters, numbered from 0.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY reply_id DESC) AS rn FROM chunk_replies
), parts AS (
    SELECT article_id, reply_id,
           list_filter(
             list_transform(string_split(raw, '<CHUNK>'),
               lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')),
             lambda s: length(s) >= 400) AS ps
    FROM latest WHERE rn = 1 AND raw IS NOT NULL
)
SELECT CAST(article_id AS VARCHAR) || '_p' || CAST(i - 1 AS VARCHAR) AS chunk_id, article_id, reply_id,
       CAST(i - 1 AS INTEGER) AS pos, ps[i] AS texto
FROM (SELECT article_id, reply_id, ps, generate_subscripts(ps, 1) AS i FROM parts)
