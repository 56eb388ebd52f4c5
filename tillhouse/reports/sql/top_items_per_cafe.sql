WITH sold AS (
    SELECT establishment_id, menu_item_id, sum(quantity)::BIGINT AS units
    FROM history_lines JOIN history_orders o ON o.id = order_id
    WHERE establishment_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY ALL HAVING units > 0
)
SELECT sold.establishment_id,
    row_number() OVER (PARTITION BY sold.establishment_id ORDER BY units DESC, menu_item_id)::INTEGER
        AS position,
    menu_item_id, name AS item_name, units
FROM sold LEFT JOIN menu_rows ON id = menu_item_id QUALIFY position <= 3
