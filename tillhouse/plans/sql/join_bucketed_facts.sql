SELECT l.id AS item_id, order_id, menu_item_id, quantity, total_price, o.id IS NOT NULL AS order_found,
    establishment_id, order_time, trim(payment_method, ' ') AS payment_method, total_amount
FROM all_lines l LEFT JOIN history_orders o ON o.id = order_id WHERE l.origin = 'history'
