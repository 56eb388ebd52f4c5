WITH unlisted AS (
    SELECT menu_item_id AS id FROM sales_orders_items WHERE menu_item_id IS NOT NULL
    EXCEPT SELECT id FROM menu_items
),
last_listings AS (
    SELECT * FROM menu_exports QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
),
menu AS (
    SELECT id, establishment_id, 'current' AS origin, name, price_category AS label,
        NULL::TIMESTAMP AS restored_from
    FROM menu_rows
    UNION ALL
    SELECT id, establishment_id, if(exported_at IS NULL, 'placeholder', 'restored'), trim(nullif(name, ''), ' '),
        CASE WHEN number < 10 THEN 'Budget' WHEN number <= 20 THEN 'Standard'
             WHEN exported_at IS NOT NULL THEN 'Premium' END,
        make_timestamp(epoch_us(exported_at))
    FROM unlisted LEFT JOIN last_listings USING (id) LEFT JOIN numbers ON text = price
),
unknown_cafes AS (
    (SELECT establishment_id AS id FROM sales_orders UNION SELECT establishment_id FROM menu)
    EXCEPT SELECT id FROM cafes
),
places AS (
    SELECT id, 'current' AS origin, name, establishment_type AS label FROM cafe_rows
    UNION ALL
    SELECT id, 'placeholder', NULL, NULL FROM unknown_cafes WHERE id IS NOT NULL
)
SELECT 'menu_items_table' AS table_name, id, origin, name, label, restored_from,
    (SELECT count(DISTINCT l.id) FROM sales_orders_items l WHERE menu_item_id = menu.id) AS fact_rows
FROM menu
UNION ALL
SELECT 'cafes_table', id, origin, name, label, NULL,
    (SELECT count(DISTINCT o.id) FROM sales_orders o WHERE establishment_id = places.id)
FROM places
