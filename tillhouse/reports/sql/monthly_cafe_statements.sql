WITH costed AS (
    SELECT o.establishment_id, order_month, total, quantity * cost::VARCHAR::DECIMAL(24, 9) AS spent
    FROM history_lines l
    JOIN history_orders o ON o.id = order_id
    LEFT JOIN listings m ON m.id = menu_item_id AND exported_at <= order_time
    WHERE total IS NOT NULL AND order_time IS NOT NULL AND o.establishment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY exported_at DESC) = 1
),
months AS (
    SELECT establishment_id, order_month,
        coalesce(sum(total) FILTER (total > 0), 0) AS sales,
        coalesce(sum(total) FILTER (total < 0), 0) AS refunds,
        coalesce(sum(total) FILTER (spent IS NULL), 0) AS uncosted_amount,
        round(coalesce(sum(spent), 0), 2) AS cost_of_goods
    FROM costed GROUP BY ALL
)
SELECT establishment_id, order_month, sales::DOUBLE AS sales, refunds::DOUBLE AS refunds,
    uncosted_amount::DOUBLE AS uncosted_amount, cost_of_goods::DOUBLE AS cost_of_goods,
    (sales + refunds - uncosted_amount - cost_of_goods)::DOUBLE AS gross_profit
FROM months
