WITH counts AS (SELECT source_id, count(*)::INTEGER AS items FROM feed_lines GROUP BY ALL)
SELECT fetch_id, url, o.id AS order_id, coalesce(items, 0) AS item_count
FROM sales
LEFT JOIN feed_orders o ON o.source_id = fetch_id
LEFT JOIN counts ON counts.source_id = fetch_id
WHERE o.source_id IS NOT NULL OR items > 0
