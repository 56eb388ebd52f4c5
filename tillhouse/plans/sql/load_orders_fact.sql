SELECT source_id AS file_id, * EXCLUDE (origin, source_id) FROM order_facts WHERE origin = 'landed'
