WITH
alone AS (SELECT product, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY ALL HAVING together >= 20
)
SELECT product_a, product_b, together AS baskets, together / a.n AS confidence_ab,
    together / b.n AS confidence_ba,
    together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN alone a ON a.product = product_a JOIN alone b ON b.product = product_b
