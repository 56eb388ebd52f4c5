WITH mix AS (
    SELECT date_trunc('month', order_date) AS month, lower(trim(payment_method, ' ')) AS method,
        count(*) AS orders, round(sum(amount), 2)::DOUBLE AS revenue,
        count(*) / sum(count(*)) OVER (PARTITION BY month) AS order_share
    FROM history_orders WHERE order_date IS NOT NULL GROUP BY month, method
)
SELECT strftime(month, '%Y-%m') AS order_month, method AS payment_method, orders, revenue, order_share,
    (SELECT sum(if(earlier.method IS NOT DISTINCT FROM mix.method, earlier.order_share, 0))
     FROM mix earlier WHERE earlier.month = mix.month - INTERVAL 1 MONTH) AS previous_share
FROM mix
