SELECT source_id AS file_id, run_id, arrived_at AS landed_at,
    created_at, establishment_id, id, payment_method, total_amount
FROM raw_orders WHERE origin = 'landed'
