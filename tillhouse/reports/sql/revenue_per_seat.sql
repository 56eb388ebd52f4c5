WITH per_cafe AS (
    SELECT c.id AS cafe_id, establishment_type, avg_seats, count(DISTINCT order_date) AS trading_days,
        round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
        revenue / nullif(avg_seats * trading_days, 0) AS per_seat_day
    FROM cafe_rows c LEFT JOIN history_orders ON c.id = establishment_id AND order_date IS NOT NULL
    GROUP BY c.id, establishment_type, avg_seats
)
SELECT *,
    sum(revenue) FILTER (per_seat_day IS NOT NULL) OVER kind
        / sum(avg_seats * trading_days) FILTER (per_seat_day IS NOT NULL) OVER kind AS type_per_seat_day
FROM per_cafe WINDOW kind AS (PARTITION BY establishment_type)
