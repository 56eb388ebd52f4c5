WITH counted AS (
    SELECT establishment_id, count(*) AS orders, count(*) FILTER (total_amount < 0) AS refunds,
        round(sum(if(total_amount < 0, -amount, 0)), 2)::DOUBLE AS refunded
    FROM history_orders WHERE establishment_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
SELECT *, refunds / orders AS refund_rate, sum(refunds) OVER () / sum(orders) OVER () AS chain_rate,
    2 * (sqrt(refunds + 0.375) - sqrt(orders * chain_rate + 0.375)) AS z_score
FROM counted
