WITH
copies AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS number
    FROM (SELECT DISTINCT exported_at FROM listings)
),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY id, price, cost ORDER BY number) AS island
    FROM listings JOIN copies USING (exported_at)
),
runs AS (
    SELECT id, price, cost, min(exported_at) AS valid_from, max(number) AS last_number
    FROM islands GROUP BY id, price, cost, island
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INTEGER AS version,
    price, cost, valid_from, copies.exported_at AS valid_to
FROM runs LEFT JOIN copies ON number = last_number + 1
