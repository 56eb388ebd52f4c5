WITH
old AS (SELECT * FROM listings WHERE exported_at = (SELECT max(exported_at) FROM listings)),
compared AS (
    SELECT coalesce(old.id, new.id) AS id, old.price AS old_price, new.price AS new_price,
        CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        concat_ws(',',
            if(old.category IS DISTINCT FROM new.category, 'category', NULL),
            if(old.cost IS DISTINCT FROM new.cost, 'cost', NULL),
            if(old.establishment_id IS DISTINCT FROM new.establishment_id, 'establishment_id', NULL),
            if(old.name IS DISTINCT FROM new.name, 'name', NULL),
            if(old.price IS DISTINCT FROM new.price, 'price', NULL)) AS differing
    FROM old FULL JOIN menu_rows new ON old.id = new.id
)
SELECT id, change, if(change = 'changed', differing, NULL) AS changed_columns, old_price, new_price
FROM compared WHERE change <> 'changed' OR differing <> ''
