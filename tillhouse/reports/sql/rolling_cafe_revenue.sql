WITH
calendar AS (
    SELECT establishment_id,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM cafe_days GROUP BY establishment_id
),
days AS (
    SELECT establishment_id, order_date, coalesce(revenue, 0) AS takings
    FROM calendar LEFT JOIN cafe_days USING (establishment_id, order_date)
)
SELECT establishment_id, order_date, takings::DOUBLE AS revenue,
    (sum(takings) OVER (cafe ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(takings) OVER (cafe ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
    (sum(takings) OVER (
        PARTITION BY establishment_id, date_trunc('month', order_date) ORDER BY order_date))::DOUBLE
        AS month_to_date
FROM days WINDOW cafe AS (PARTITION BY establishment_id ORDER BY order_date)
