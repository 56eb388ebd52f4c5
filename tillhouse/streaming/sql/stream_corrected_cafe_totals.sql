SELECT establishment_id, count(*) AS orders, round(sum(amount), 2)::DOUBLE AS revenue,
    max(arrived_at) AS last_fetched_at
FROM latest_orders GROUP BY establishment_id
