-- RSS items with title and link, date fallback and first category, repeats counted once.
SELECT DISTINCT poll_id, item_pos, feed_id, poll_ts, title, link,
       coalesce(published, updated, '') AS date,
       CASE WHEN categories IS NOT NULL AND len(categories) >= 1 AND categories[1] IS NOT NULL
            THEN categories[1] ELSE 'Sin categoría' END AS category
FROM feed_items
WHERE title IS NOT NULL AND link IS NOT NULL
