WITH item_files AS (
    SELECT f.run_id, landed_at, count(source_id)::INTEGER AS item_count,
        coalesce(sum(total), 0)::DOUBLE AS items_total
    FROM files f LEFT JOIN (SELECT * FROM all_lines WHERE origin = 'landed') ON source_id = file_id
    WHERE file_name = 'orders_items_data.json' AND json_type(document) = 'ARRAY'
    GROUP BY f.run_id, landed_at
)
SELECT o.run_id, id AS order_id, total_amount, i.run_id IS NOT NULL AS matched, item_count, items_total
FROM all_orders o LEFT JOIN item_files i
    ON i.run_id = o.run_id AND abs(epoch_us(landed_at) - epoch_us(arrived_at)) <= 3600000000
WHERE origin = 'landed'
