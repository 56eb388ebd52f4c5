SELECT l.id AS item_id, order_id, menu_item_id, quantity, total_price, o.establishment_id,
    order_date::VARCHAR AS order_date, day_period, trim(payment_method, ' ') AS payment_method,
    c.name AS cafe_name, location, establishment_type, m.name AS item_name, category, price_category
FROM history_lines l
LEFT JOIN history_orders o ON o.id = order_id
LEFT JOIN cafe_rows c ON c.id = o.establishment_id
LEFT JOIN menu_rows m ON m.id = menu_item_id
