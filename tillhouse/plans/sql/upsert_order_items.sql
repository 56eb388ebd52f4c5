WITH winners AS (
    SELECT id AS order_id, source_id FROM feed_orders SEMI JOIN feed_lines USING (source_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, source_id DESC) = 1
)
SELECT id, menu_item_id, order_id, quantity, unit_price, 'history' AS source
FROM history_lines ANTI JOIN winners USING (order_id)
UNION ALL
SELECT id, menu_item_id, winners.order_id, quantity, unit_price, 'feed'
FROM feed_lines JOIN winners USING (source_id)
