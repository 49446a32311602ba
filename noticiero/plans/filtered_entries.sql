-- Entries of both sources in feed order, category filter, numbered 1.. without gaps.
WITH el AS (
    SELECT response_id, fetched_ts, i - 1 AS pos, content_elements[i] AS e
    FROM (SELECT response_id, fetched_ts, content_elements,
                 generate_subscripts(content_elements, 1) AS i
          FROM section_responses
          WHERE http_status = 200 AND content_elements IS NOT NULL)
), api_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY e.display_date DESC NULLS LAST, pos) AS rank
    FROM el
    WHERE e.taxonomy_section = '/politica'
      AND e.website_url IS NOT NULL AND e.headlines IS NOT NULL AND e.headlines.basic IS NOT NULL
), api AS (
    SELECT f.feed_id, f.feed_order, r.fetched_ts AS ts, r.response_id AS unit, r.rank AS item,
           r.e.headlines.basic AS title,
           'https://portal-sur.example/' || regexp_replace(r.e.website_url, '^/+', '') AS link,
           coalesce(r.e.last_updated_date, '') AS date, 'Política' AS category
    FROM api_ranked r CROSS JOIN (SELECT * FROM feeds WHERE kind = 'api' AND active) f
    WHERE r.rank BETWEEN 1 AND 50
), rss AS (
    SELECT DISTINCT i.feed_id, f.feed_order, i.poll_ts AS ts, i.poll_id AS unit, i.item_pos AS item, i.title, i.link,
           coalesce(i.published, i.updated, '') AS date,
           CASE WHEN i.categories IS NOT NULL AND len(i.categories) >= 1 AND i.categories[1] IS NOT NULL
                THEN i.categories[1] ELSE 'Sin categoría' END AS category
    FROM feed_items i JOIN feeds f ON f.feed_id = i.feed_id AND f.active AND f.kind = 'rss'
    WHERE i.title IS NOT NULL AND i.link IS NOT NULL
), entries AS (
    SELECT * FROM api UNION ALL SELECT * FROM rss
), kept AS (
    SELECT row_number() OVER (ORDER BY feed_order, ts, unit, item) AS id, *
    FROM entries WHERE category IN ('Política', 'Economía', 'Sociedad', 'Sin categoría')
)
SELECT CAST(id AS BIGINT) AS id, feed_id, title, link, date, category, substring(title, 1, 50) AS preview FROM kept
