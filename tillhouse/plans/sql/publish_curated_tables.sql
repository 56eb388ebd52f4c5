WITH
orders AS (SELECT * EXCLUDE (origin, source_id) FROM order_facts WHERE origin = 'history'),
lines AS (
    SELECT id, menu_item_id, order_id, quantity, unit_price, total_price
    FROM all_lines WHERE origin = 'history'
),
filled AS (
    UNPIVOT (SELECT 'cafes' AS t, count(*) AS n, count(COLUMNS(*)) FROM cafe_rows)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'menu_items' AS t, count(*) AS n, count(COLUMNS(*)) FROM menu_rows)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'sales_orders' AS t, count(*) AS n, count(COLUMNS(*)) FROM orders)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'sales_orders_items' AS t, count(*) AS n, count(COLUMNS(*)) FROM lines)
    ON COLUMNS(* EXCLUDE (t, n))
)
SELECT t AS table_name, name AS column_name, n AS row_count, n - value AS null_count FROM filled
