WITH orphans AS (
    SELECT 'item_order' AS relationship, order_id AS missing_key, l.id
    FROM sales_orders_items l ANTI JOIN sales_orders o ON o.id = order_id
    UNION
    SELECT 'item_menu', menu_item_id, l.id
    FROM sales_orders_items l ANTI JOIN menu_items m ON m.id = menu_item_id
    UNION
    SELECT 'order_cafe', establishment_id, o.id
    FROM sales_orders o ANTI JOIN cafes c ON c.id = establishment_id
    UNION
    SELECT 'menu_cafe', establishment_id, m.id
    FROM menu_items m ANTI JOIN cafes c ON c.id = establishment_id
)
SELECT relationship, missing_key, count(*) AS child_rows, min(id) AS first_child_id
FROM orphans GROUP BY ALL
