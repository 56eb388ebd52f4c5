WITH sizes AS (
    SELECT order_id AS id, count(DISTINCT menu_item_id)::INTEGER AS size
    FROM sales_orders_items WHERE quantity > 0 GROUP BY order_id
)
SELECT day_period, coalesce(size, 0) AS basket_size, count(*) AS orders,
    round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY day_period) AS order_share
FROM history_orders LEFT JOIN sizes USING (id) GROUP BY day_period, basket_size
