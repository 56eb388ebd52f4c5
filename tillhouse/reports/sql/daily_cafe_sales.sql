WITH order_units AS (SELECT order_id AS id, sum(quantity) AS units FROM history_lines GROUP BY ALL)
SELECT establishment_id, order_date, count(*) AS orders, round(sum(amount), 2)::DOUBLE AS revenue,
    revenue / nullif(count(total_amount), 0) AS avg_ticket, coalesce(sum(units), 0)::BIGINT AS units
FROM history_orders LEFT JOIN order_units USING (id)
WHERE order_date IS NOT NULL GROUP BY establishment_id, order_date
