WITH last_sales AS (
    SELECT menu_item_id AS id, max(order_date) AS last_sold
    FROM sales_orders_items JOIN history_orders o ON o.id = order_id
    WHERE quantity > 0 GROUP BY menu_item_id
)
SELECT id AS menu_item_id, establishment_id, name AS item_name, last_sold
FROM menu_rows JOIN flags ON text = is_available LEFT JOIN last_sales USING (id)
WHERE flag AND (last_sold IS NULL OR last_sold < DATE '2024-04-01')
