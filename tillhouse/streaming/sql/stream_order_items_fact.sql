SELECT source_id AS fetch_id, position, id, menu_item_id, order_id, quantity, unit_price, total_price
FROM feed_lines
