-- Section-feed elements of '/politica', newest first per response, ranks 1..50, absolute links.
WITH el AS (
    SELECT response_id, fetched_ts, i - 1 AS pos, content_elements[i] AS e
    FROM (SELECT response_id, fetched_ts, content_elements,
                 generate_subscripts(content_elements, 1) AS i
          FROM section_responses
          WHERE http_status = 200 AND content_elements IS NOT NULL)
), usable AS (
    SELECT * FROM el
    WHERE e.taxonomy_section = '/politica'
      AND e.website_url IS NOT NULL AND e.headlines IS NOT NULL AND e.headlines.basic IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY e.display_date DESC NULLS LAST, pos) AS rank
    FROM usable
)
SELECT response_id, CAST(pos AS INTEGER) AS pos, CAST(rank AS INTEGER) AS rank, e.headlines.basic AS title,
       'https://portal-sur.example/' || regexp_replace(e.website_url, '^/+', '') AS link,
       coalesce(e.last_updated_date, '') AS date, 'Política' AS category
FROM ranked WHERE rank BETWEEN 1 AND 50
