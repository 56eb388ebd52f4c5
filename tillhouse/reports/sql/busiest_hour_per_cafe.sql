WITH spans AS (
    SELECT establishment_id, order_month, order_time AS peak_start,
        count(*) OVER span AS peak_orders, round(sum(amount) OVER span, 2)::DOUBLE AS peak_revenue
    FROM history_orders WHERE establishment_id IS NOT NULL AND order_time IS NOT NULL
    WINDOW span AS (
        PARTITION BY establishment_id ORDER BY epoch_us(order_time)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (
    PARTITION BY establishment_id, order_month ORDER BY peak_orders DESC, peak_start) = 1
