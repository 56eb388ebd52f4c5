WITH lines AS (SELECT source_id, count(*) AS lines, sum(total) AS total FROM feed_lines GROUP BY ALL)
SELECT source_id AS fetch_id, (origin IS NOT NULL)::BIGINT AS orders, coalesce(lines, 0) AS lines,
    round(coalesce(amount, 0), 2)::DOUBLE AS order_amount, coalesce(total, 0)::DOUBLE AS line_amount
FROM feed_orders FULL JOIN lines USING (source_id)
