SELECT id, created_at AS time_text, order_time AS created_at
FROM all_orders WHERE origin = 'history'
