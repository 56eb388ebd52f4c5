SELECT l.id AS item_id, menu_item_id, quantity, unit_price, m.id IS NOT NULL AS menu_found,
    name AS item_name, category, price AS menu_price, price_category
FROM sales_orders_items l LEFT JOIN menu_rows m ON m.id = menu_item_id
