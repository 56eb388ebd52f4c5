SELECT source_id AS fetch_id, * EXCLUDE (origin, source_id) FROM order_facts WHERE origin = 'feed'
