WITH RECURSIVE
limits AS (SELECT count(DISTINCT order_id) AS n, greatest(5, ceil(n * 0.0005)) AS needed FROM baskets),
holders AS (
    SELECT order_id, product AS products, product AS last, 1 AS set_size FROM baskets
    UNION ALL
    SELECT order_id, h.products || ' | ' || product, product, h.set_size + 1
    FROM holders h JOIN baskets USING (order_id) WHERE product > last
    QUALIFY count(*) OVER (PARTITION BY h.products, product) >= (SELECT needed FROM limits)
)
SELECT products, set_size, count(*) AS baskets, count(*) / (SELECT n FROM limits) AS support
FROM holders WHERE set_size >= 2 GROUP BY products, set_size
