SELECT id, created_at AS time_text, order_hour, day_period
FROM all_orders WHERE origin = 'history'
