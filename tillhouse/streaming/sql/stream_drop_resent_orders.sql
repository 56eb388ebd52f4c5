SELECT DISTINCT id, establishment_id, created_at, payment_method, total_amount
FROM feed_orders WHERE id IS NOT NULL
