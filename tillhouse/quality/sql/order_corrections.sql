WITH versions AS (
    SELECT * FROM history_orders UNION ALL SELECT * FROM feed_orders WHERE id IS NOT NULL
)
SELECT id AS order_id, source_id AS fetch_id, arrived_at AS fetched_at,
    lag(source_id) OVER in_turn AS previous_fetch_id,
    concat_ws(',',
        if(created_at IS DISTINCT FROM lag(created_at) OVER in_turn, 'created_at', NULL),
        if(establishment_id IS DISTINCT FROM lag(establishment_id) OVER in_turn, 'establishment_id', NULL),
        if(payment_method IS DISTINCT FROM lag(payment_method) OVER in_turn, 'payment_method', NULL),
        if(total_amount IS DISTINCT FROM lag(total_amount) OVER in_turn, 'total_amount', NULL)
    ) AS changed_columns,
    lag(total_amount) OVER in_turn AS old_amount, total_amount AS new_amount
FROM versions
WINDOW in_turn AS (PARTITION BY id ORDER BY arrived_at NULLS FIRST, source_id)
QUALIFY row_number() OVER in_turn > 1 AND changed_columns <> ''
