WITH facts AS (
    SELECT 'orders_table' AS table_name, order_time, order_month, amount FROM all_orders WHERE origin = 'history'
    UNION ALL
    SELECT 'orders_items_table', order_time, order_month, total::DECIMAL(38, 9)
    FROM all_lines l LEFT JOIN history_orders o ON o.id = l.order_id WHERE l.origin = 'history'
)
SELECT if(order_time < TIMESTAMP '2024-01-15', 'archive', 'live') AS store, table_name, order_month,
    count(*) AS row_count, round(coalesce(sum(amount), 0), 2)::DOUBLE AS amount
FROM facts GROUP BY ALL
