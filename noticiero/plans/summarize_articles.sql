-- Extractive summary: sentences scored by mean rarity of their distinct tokens (title tokens doubled).
WITH sent AS (
    SELECT article_id, CAST(i - 1 AS INTEGER) AS pos, ss[i] AS sentence
    FROM (SELECT article_id, ss, generate_subscripts(ss, 1) AS i
          FROM (SELECT article_id,
                       list_filter(
                         list_transform(
                           string_split(regexp_replace(text, '([.!?…])[ \t\r\n]+', '\1' || chr(1), 'g'), chr(1)),
                           lambda s: regexp_replace(s, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')),
                         lambda s: s <> '') AS ss
                FROM news_articles WHERE text IS NOT NULL AND text <> ''))
), n_docs AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM news_articles),
doc_tokens AS (
    SELECT DISTINCT article_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS token
    FROM news_articles WHERE text IS NOT NULL
), dfs AS (SELECT token, CAST(count(*) AS DOUBLE) AS df FROM doc_tokens GROUP BY token),
title_tokens AS (
    SELECT DISTINCT article_id, unnest(list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS token
    FROM news_articles WHERE title IS NOT NULL
), sent_tokens AS (
    SELECT article_id, pos, list_filter(regexp_split_to_array(lower(sentence), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS toks
    FROM sent
), distinct_tokens AS (
    SELECT DISTINCT article_id, pos, unnest(toks) AS token FROM sent_tokens
), scored_tokens AS (
    SELECT d.article_id, d.pos,
           ln(1 + (SELECT n FROM n_docs) / f.df) * CASE WHEN t.token IS NOT NULL THEN 2 ELSE 1 END AS w
    FROM distinct_tokens d JOIN dfs f USING (token)
    LEFT JOIN title_tokens t ON t.article_id = d.article_id AND t.token = d.token
), scores AS (
    SELECT article_id, pos, round(sum(w) / count(*), 9) AS score FROM scored_tokens GROUP BY ALL
), ranked AS (
    SELECT s.article_id, s.pos, s.sentence, len(st.toks) AS words,
           row_number() OVER (PARTITION BY s.article_id ORDER BY coalesce(sc.score, 0) DESC, s.pos) AS r
    FROM sent s JOIN sent_tokens st USING (article_id, pos) LEFT JOIN scores sc USING (article_id, pos)
), running AS (
    SELECT *, sum(words) OVER (PARTITION BY article_id ORDER BY r ROWS UNBOUNDED PRECEDING) AS cum FROM ranked
), picked AS (
    SELECT article_id, string_agg(sentence, ' ' ORDER BY pos) AS summary
    FROM running WHERE r = 1 OR cum <= 200 GROUP BY article_id
), words AS (
    SELECT article_id, text,
           len(list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS n_words
    FROM news_articles
)
SELECT w.article_id,
       CASE WHEN w.text IS NULL OR w.text = '' THEN ''
            WHEN w.n_words < 150 THEN regexp_replace(w.text, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')
            ELSE coalesce(p.summary, '') END AS summary
FROM words w LEFT JOIN picked p USING (article_id)
