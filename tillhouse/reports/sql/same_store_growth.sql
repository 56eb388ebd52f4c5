WITH monthly AS (
    SELECT establishment_id, establishment_type, date_trunc('month', order_date) AS month,
        sum(amount) AS takings
    FROM history_orders JOIN cafe_rows c ON c.id = establishment_id
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(now.month, '%Y-%m') AS order_month, now.establishment_type, count(*) AS cafes,
    round(sum(now.takings), 2)::DOUBLE AS revenue,
    round(sum(earlier.takings), 2)::DOUBLE AS prior_revenue,
    if(prior_revenue > 0, revenue / prior_revenue, NULL) AS revenue_ratio
FROM monthly now JOIN monthly earlier
    ON earlier.establishment_id = now.establishment_id AND earlier.month = now.month - INTERVAL 1 YEAR
GROUP BY now.month, now.establishment_type
