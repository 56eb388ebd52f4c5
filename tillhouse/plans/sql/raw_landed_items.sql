SELECT source_id AS file_id, run_id, arrived_at AS landed_at,
    id, menu_item_id, order_id, quantity, unit_price
FROM raw_lines WHERE origin = 'landed'
