SELECT DISTINCT * EXCLUDE (origin, source_id) FROM order_facts WHERE origin = 'history'
