WITH gaps AS (
    SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end
    FROM (SELECT DISTINCT id FROM sales_orders)
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
    count(DISTINCT order_id) AS ids_with_items
FROM (SELECT * FROM gaps WHERE gap_end >= gap_start)
LEFT JOIN sales_orders_items ON order_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
