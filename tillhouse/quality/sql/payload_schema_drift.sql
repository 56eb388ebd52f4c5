WITH
objects AS (
    SELECT 'top' AS section, fetch_id, fetched_at, document AS object FROM sales
    UNION ALL SELECT 'order', fetch_id, fetched_at, document -> '$.order' FROM sales
    UNION ALL SELECT 'item', source_id, arrived_at, i FROM elements WHERE origin = 'feed'
),
members AS (
    SELECT section, fetch_id, fetched_at, unnest(json_keys(object)) AS field,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT section, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(DISTINCT fetch_id) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY ALL
