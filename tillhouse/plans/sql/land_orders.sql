SELECT arrived_at AS fetched_at, source_id AS fetch_id,
    created_at, establishment_id, id, payment_method, total_amount
FROM feed_orders
