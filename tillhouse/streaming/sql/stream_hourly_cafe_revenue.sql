WITH deliveries AS (
    SELECT *, arrived_at > order_time + INTERVAL 24 HOUR AS late
    FROM feed_orders WHERE order_time IS NOT NULL
)
SELECT establishment_id, date_trunc('hour', order_time) AS hour_start,
    count(*) FILTER (NOT late) AS orders, round(sum(if(late, 0, amount)), 2)::DOUBLE AS revenue,
    count(*) FILTER (late) AS late_orders
FROM deliveries GROUP BY establishment_id, hour_start
