SELECT id, created_at AS time_text, month_name
FROM all_orders WHERE origin = 'history'
