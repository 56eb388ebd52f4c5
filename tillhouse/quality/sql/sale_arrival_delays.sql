WITH
firsts AS (
    SELECT order_date, (epoch_us(arrived_at) - epoch_us(order_time)) / 1e6 AS delay
    FROM feed_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, source_id) = 1
)
SELECT order_date, count(*) AS orders, count(*) FILTER (delay > 3600) AS late_orders,
    list(delay ORDER BY delay)[ceil(count(*) * 0.5)::BIGINT] AS median_delay,
    list(delay ORDER BY delay)[ceil(count(*) * 0.95)::BIGINT] AS p95_delay,
    max(delay) AS max_delay
FROM firsts WHERE order_date IS NOT NULL GROUP BY order_date
