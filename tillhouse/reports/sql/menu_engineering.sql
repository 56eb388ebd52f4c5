WITH bought AS (
    SELECT o.establishment_id, menu_item_id AS id, sum(quantity) AS units
    FROM history_lines JOIN history_orders o ON o.id = order_id WHERE quantity > 0 GROUP BY ALL
),
items AS (
    SELECT establishment_id, id AS menu_item_id, name AS item_name, gross_margin,
        coalesce(units, 0)::BIGINT AS units, round(gross_margin * 100)::BIGINT AS cents
    FROM menu_rows LEFT JOIN bought USING (establishment_id, id)
    WHERE establishment_id IS NOT NULL AND gross_margin IS NOT NULL
),
measured AS (
    SELECT *, sum(units) OVER cafe AS cafe_units,
        units * count(*) OVER cafe * 100 >= cafe_units * 70 AS popular,
        cents * cafe_units >= sum(cents * units) OVER cafe AS profitable
    FROM items WINDOW cafe AS (PARTITION BY establishment_id)
)
SELECT establishment_id, menu_item_id, item_name, gross_margin, units, units / cafe_units AS unit_share,
    CASE WHEN popular AND profitable THEN 'star' WHEN popular THEN 'plowhorse'
         WHEN profitable THEN 'puzzle' ELSE 'dog' END AS menu_class
FROM measured WHERE cafe_units > 0
