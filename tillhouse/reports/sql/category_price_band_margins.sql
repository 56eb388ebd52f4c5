WITH earned AS (
    SELECT m.id, sum(total) AS takings, sum(quantity * cost) AS spent
    FROM menu_rows m JOIN history_lines ON menu_item_id = m.id
    WHERE total IS NOT NULL AND cost IS NOT NULL GROUP BY m.id
)
SELECT category, price_category, count(*) AS menu_items, avg(margin_percentage) AS listed_margin,
    coalesce(sum(takings), 0)::DOUBLE AS revenue,
    (revenue - sum(spent)) / nullif(revenue, 0) * 100 AS earned_margin
FROM menu_rows LEFT JOIN earned USING (id) GROUP BY category, price_category
