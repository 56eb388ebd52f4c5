WITH
charges AS (
    SELECT id, establishment_id, epoch_us(order_time) AS time,
        lower(trim(payment_method, ' ')) AS method,
        round(total_amount::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS charged
    FROM history_orders
    WHERE order_time IS NOT NULL AND establishment_id IS NOT NULL AND payment_method IS NOT NULL
      AND total_amount > 0
),
following AS (
    SELECT *, lag(id) OVER alike AS previous_order_id, time - lag(time) OVER alike AS gap
    FROM charges WINDOW alike AS (PARTITION BY establishment_id, method, charged ORDER BY time, id)
)
SELECT id AS order_id, previous_order_id, establishment_id, charged AS amount,
    (gap // 1000000)::INTEGER AS seconds_apart
FROM following WHERE gap <= 120000000
