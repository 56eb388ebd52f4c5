SELECT 'cafes' AS table_name, id, name AS column_name, value AS raw_value
FROM (
    UNPIVOT (SELECT id, has_sockets, has_toilet, has_wifi, can_take_calls FROM cafes)
    ON COLUMNS(* EXCLUDE id)
) ANTI JOIN flags ON text = value
UNION ALL
SELECT 'cafes', id, 'seats', cafes.seats FROM cafes JOIN cafe_rows USING (id)
WHERE cafes.seats IS NOT NULL AND min_seats IS NULL
UNION ALL
SELECT 'menu_items', id, name, value
FROM (UNPIVOT (SELECT id, price, cost FROM menu_items) ON price, cost)
ANTI JOIN numbers ON text = value
UNION ALL
SELECT 'sales_orders', id, 'created_at', created_at FROM history_orders
WHERE created_at IS NOT NULL AND order_time IS NULL
