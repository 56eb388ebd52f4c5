SELECT establishment_type, day_of_week, day_period, count(*) AS orders,
    round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY establishment_type) AS order_share
FROM history_orders LEFT JOIN cafe_rows c ON c.id = establishment_id
GROUP BY establishment_type, day_of_week, day_period
