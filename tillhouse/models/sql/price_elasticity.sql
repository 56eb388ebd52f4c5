WITH
observations AS (
    SELECT m.id, ln(m.price) AS x, ln(sum(quantity)) AS y
    FROM listings m
    JOIN history_lines l ON l.menu_item_id = m.id AND quantity > 0
    JOIN history_orders o ON o.id = l.order_id
    WHERE m.price > 0 AND order_time >= exported_at AND order_time < exported_at + INTERVAL 28 DAY
    GROUP BY m.id, exported_at, m.price
),
centred AS (
    SELECT id, if(min(x) OVER item < max(x) OVER item, x - avg(x) OVER item, 0) AS dx,
        y - avg(y) OVER item AS dy
    FROM observations WINDOW item AS (PARTITION BY id)
)
SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, count(*) AS observations,
    count(DISTINCT id) AS menu_items, sum(dx * dy) / nullif(sum(dx * dx), 0) AS elasticity
FROM centred JOIN menu_items USING (id) WHERE category IS NOT NULL GROUP BY 1
