WITH counts AS (SELECT source_id, count(*)::INTEGER AS items FROM feed_lines GROUP BY ALL)
SELECT fetch_id,
    CASE WHEN failed THEN 'failed'
         WHEN document IS NULL THEN 'malformed'
         WHEN o.source_id IS NOT NULL OR items > 0 THEN 'landed'
         ELSE 'empty' END AS outcome,
    o.source_id IS NOT NULL AS has_order, o.id AS order_id, coalesce(items, 0) AS item_count
FROM responses
LEFT JOIN feed_orders o ON o.source_id = fetch_id
LEFT JOIN counts ON counts.source_id = fetch_id
