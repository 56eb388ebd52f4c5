WITH priced AS (
    SELECT l.id AS item_id, order_id, o.establishment_id, menu_item_id, exported_at, unit_price,
        price AS menu_price, unit_price - price AS difference
    FROM history_lines l
    JOIN history_orders o ON o.id = order_id
    JOIN listings m ON m.id = menu_item_id AND exported_at <= order_time
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY l.id)
)
SELECT * FROM priced WHERE abs(difference) > 0.005
