SELECT arrived_at::DATE AS fetch_date, category, sum(quantity)::BIGINT AS units,
    sum(total)::DOUBLE AS revenue,
    round(coalesce(sum(total - quantity * cost::VARCHAR::DECIMAL(18, 9)), 0), 2)::DOUBLE AS profit
FROM feed_lines LEFT JOIN menu_rows m ON m.id = menu_item_id
WHERE total IS NOT NULL GROUP BY fetch_date, category
