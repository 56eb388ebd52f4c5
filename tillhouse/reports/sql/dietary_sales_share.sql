SELECT location, sum(quantity)::BIGINT AS units,
    sum(quantity * vegan.flag::INTEGER) / sum(quantity) FILTER (vegan.flag IS NOT NULL) AS vegan_share,
    sum(quantity * gluten_free.flag::INTEGER) / sum(quantity) FILTER (gluten_free.flag IS NOT NULL)
        AS gluten_free_share
FROM history_lines
JOIN history_orders o ON o.id = order_id
JOIN cafe_rows c ON c.id = o.establishment_id
JOIN menu_rows m ON m.id = menu_item_id
LEFT JOIN flags vegan ON vegan.text = is_vegan
LEFT JOIN flags gluten_free ON gluten_free.text = is_gluten_free
WHERE quantity > 0 GROUP BY location
