-- Active feeds numbered from 1 in crawl order.
SELECT CAST(row_number() OVER (ORDER BY feed_order, feed_id) AS INTEGER) AS position,
       feed_id, feed_order, kind, url
FROM feeds WHERE active
