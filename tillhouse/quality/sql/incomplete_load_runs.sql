WITH runs AS (
    SELECT run_id, min(landed_at) AS started_at, list(file_name) AS names,
        bool_or(file_name = 'orders_items_data.json' AND json_type(document) = 'ARRAY') AS has_list
    FROM files GROUP BY run_id
),
sold AS (SELECT run_id, min(id) AS order_id FROM all_orders WHERE origin = 'landed' GROUP BY run_id),
listed AS (
    SELECT run_id, count(*) AS objects, bool_or(all_lines.order_id <> sold.order_id) AS strays
    FROM all_lines LEFT JOIN sold USING (run_id) WHERE origin = 'landed' GROUP BY run_id
)
SELECT run_id, started_at, order_id, if(has_list, coalesce(objects, 0), NULL) AS item_count,
    CASE WHEN 'orders_data.json' NOT IN names THEN 'no_order_file'
         WHEN order_id IS NULL THEN 'unreadable_order'
         WHEN 'orders_items_data.json' NOT IN names THEN 'no_items_file'
         WHEN item_count IS NULL THEN 'unreadable_items'
         WHEN item_count = 0 THEN 'no_items'
         WHEN strays THEN 'other_order' END AS problem
FROM runs LEFT JOIN sold USING (run_id) LEFT JOIN listed USING (run_id)
WHERE problem IS NOT NULL
