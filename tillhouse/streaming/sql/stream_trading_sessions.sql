WITH
orders AS (
    SELECT DISTINCT id, establishment_id, order_time FROM feed_orders
    WHERE id IS NOT NULL AND establishment_id IS NOT NULL AND order_time IS NOT NULL
),
marked AS (
    SELECT *, order_time > INTERVAL 60 MINUTE
        + lag(order_time) OVER (PARTITION BY establishment_id ORDER BY order_time) AS opens
    FROM orders
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY establishment_id ORDER BY order_time) AS session
    FROM marked
)
SELECT establishment_id, min(order_time) AS first_order_at, max(order_time) AS last_order_at,
    count(*) AS orders
FROM numbered GROUP BY establishment_id, session
