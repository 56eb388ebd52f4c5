SELECT o.id AS order_id, establishment_id, total_amount, c.id IS NOT NULL AS cafe_found,
    name AS cafe_name, location, avg_seats, establishment_type
FROM sales_orders o LEFT JOIN cafe_rows c ON c.id = establishment_id
