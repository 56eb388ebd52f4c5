WITH offers AS (
    SELECT product, establishment_id, min(price) AS price FROM products
    WHERE establishment_id IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT product, count(*) AS cafes, min(price) AS min_price, median(price) AS median_price,
    max(price) AS max_price, first(establishment_id ORDER BY price, establishment_id) AS cheapest_cafe_id
FROM offers GROUP BY product HAVING count(*) >= 2
