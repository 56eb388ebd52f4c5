WITH states AS (
    SELECT false AS is_after, * FROM history_orders
    UNION ALL SELECT true, * FROM history_orders ANTI JOIN latest_orders USING (id)
    UNION ALL SELECT true, * FROM latest_orders
)
SELECT establishment_id, order_date,
    count(*) FILTER (NOT is_after) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    round(sum(if(is_after, 0, amount)), 2)::DOUBLE AS revenue_before,
    round(sum(if(is_after, amount, 0)), 2)::DOUBLE AS revenue_after
FROM states WHERE establishment_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY establishment_id, order_date
HAVING orders_before <> orders_after OR revenue_before <> revenue_after
