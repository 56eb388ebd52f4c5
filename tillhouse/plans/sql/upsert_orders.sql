SELECT id, establishment_id, created_at, payment_method, total_amount, 'kept' AS change
FROM history_orders ANTI JOIN latest_orders USING (id)
UNION ALL
SELECT new.id, new.establishment_id, new.created_at, new.payment_method, new.total_amount,
    CASE WHEN old.id IS NULL THEN 'inserted'
         WHEN new.establishment_id IS NOT DISTINCT FROM old.establishment_id
          AND new.created_at IS NOT DISTINCT FROM old.created_at
          AND new.payment_method IS NOT DISTINCT FROM old.payment_method
          AND new.total_amount IS NOT DISTINCT FROM old.total_amount THEN 'unchanged'
         ELSE 'updated' END
FROM latest_orders new LEFT JOIN history_orders old ON new.id = old.id
