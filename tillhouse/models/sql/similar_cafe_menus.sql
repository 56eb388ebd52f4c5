WITH
menus AS (SELECT DISTINCT establishment_id AS cafe, product FROM products WHERE cafe IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY cafe) AS size FROM menus)
SELECT a.cafe AS cafe_a, b.cafe AS cafe_b, count(*)::INTEGER AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.product = b.product AND a.cafe < b.cafe
GROUP BY a.cafe, b.cafe, a.size, b.size HAVING similarity >= 0.8
