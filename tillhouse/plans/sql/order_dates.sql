SELECT id, created_at AS time_text, order_date::VARCHAR AS order_date
FROM all_orders WHERE origin = 'history'
