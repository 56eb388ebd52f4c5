SELECT id, created_at AS time_text, day_of_week
FROM all_orders WHERE origin = 'history'
