-- Sentences of each article: cut after . ! ? or … followed by white space, strip, drop empties.
WITH cut AS (
    SELECT article_id,
           list_filter(
             list_transform(
               string_split(regexp_replace(text, '([.!?…])[ \t\r\n]+', '\1' || chr(1), 'g'), chr(1)),
               lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')),
             lambda s: s <> '') AS ss
    FROM news_articles WHERE text IS NOT NULL AND text <> ''
)
SELECT article_id, CAST(i - 1 AS INTEGER) AS pos, ss[i] AS sentence
FROM (SELECT article_id, ss, generate_subscripts(ss, 1) AS i FROM cut)
