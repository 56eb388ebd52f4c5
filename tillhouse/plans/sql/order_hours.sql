SELECT id, created_at AS time_text, order_hour
FROM all_orders WHERE origin = 'history'
