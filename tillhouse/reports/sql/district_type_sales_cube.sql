SELECT grouping(location, establishment_type, order_month)::INTEGER AS total_level,
    location, establishment_type, order_month, count(*) AS orders,
    count(DISTINCT establishment_id) AS cafes, round(sum(amount), 2)::DOUBLE AS revenue
FROM history_orders JOIN cafe_rows c ON c.id = establishment_id
GROUP BY CUBE (location, establishment_type, order_month) HAVING count(*) > 0
