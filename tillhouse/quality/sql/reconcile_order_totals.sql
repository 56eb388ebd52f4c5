WITH
orders AS (
    SELECT o.id AS order_id, total_amount, count(l.id) AS line_count, count(total) AS priced,
        coalesce(sum(total), 0) AS lines_total,
        round(total_amount::VARCHAR::DECIMAL(38, 18), 2) - lines_total AS gap
    FROM history_orders o LEFT JOIN history_lines l ON l.order_id = o.id GROUP BY o.id, total_amount
)
SELECT order_id,
    CASE WHEN line_count = 0 THEN 'no_items'
         WHEN total_amount IS NULL OR priced < line_count THEN 'incomplete'
         WHEN abs(gap) >= 0.01 THEN 'mismatch' END AS problem,
    line_count, total_amount, lines_total::DOUBLE AS items_total,
    if(problem = 'mismatch', gap::DOUBLE, NULL) AS difference
FROM orders WHERE problem IS NOT NULL
