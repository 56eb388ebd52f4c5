-- The typed inputs that the jobs' expected results build on (DuckDB).
-- A double is rounded by way of its text, as its shortest decimal form is what counts.
-- Of a repeated key DuckDB reads the first value and the jobs the last, so these statements hold
-- where a repeated key is unknown or repeats its value. They also need amounts below 10^20.
WITH
flag_words AS (
    SELECT unnest(['1', 't', 'true', 'y', 'yes']) AS word, true AS flag
    UNION ALL
    SELECT unnest(['0', 'f', 'false', 'n', 'no']), false
),
flag_texts AS (
    SELECT unnest([has_sockets, has_toilet, has_wifi, can_take_calls]) AS text FROM cafes
    UNION
    SELECT unnest([is_available, is_vegan, is_gluten_free]) FROM menu_items
),
flags AS (
    SELECT text, flag FROM flag_texts
    JOIN flag_words ON word = lower(regexp_replace(text, '^\s+|\s+$', '', 'g'))
),
number_texts AS (
    SELECT unnest([price, cost]) AS text FROM menu_items
    UNION
    SELECT unnest([price, cost]) FROM menu_exports
),
numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS number FROM number_texts
    WHERE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
),
cafe_bands AS (
    SELECT
        nullif(_c0, '') AS _c0, id, trim(nullif(name, ''), ' ') AS name,
        nullif(map_url, '') AS map_url, nullif(img_url, '') AS img_url,
        trim(nullif(location, ''), ' ') AS location,
        (SELECT flag FROM flags WHERE text = cafes.has_sockets) AS has_sockets,
        (SELECT flag FROM flags WHERE text = cafes.has_toilet) AS has_toilet,
        (SELECT flag FROM flags WHERE text = cafes.has_wifi) AS has_wifi,
        (SELECT flag FROM flags WHERE text = cafes.can_take_calls) AS can_take_calls,
        regexp_replace(regexp_replace(nullif(seats, ''), '\s*-\s*', '-', 'g'), '\+$', '-50') AS seats
    FROM cafes
),
cafe_rows AS (
    SELECT *,
        try_cast(regexp_extract(seats, '^\d+') AS INTEGER) AS min_seats,
        if(regexp_matches(seats, '-\d+$'),
           try_cast(regexp_extract(seats, '-(\d+)$', 1) AS INTEGER), min_seats) AS max_seats,
        ((min_seats::BIGINT + max_seats) // 2)::INTEGER AS avg_seats,
        CASE WHEN avg_seats < 10 THEN 'Coffee Stand / To Go'
             WHEN avg_seats > 40 AND has_wifi AND has_sockets THEN 'Co-working Friendly'
             WHEN avg_seats > 40 THEN 'Large Cafe'
             ELSE 'Standard Cafe' END AS establishment_type
    FROM cafe_bands
),
menu_amounts AS (
    SELECT
        id, establishment_id, trim(nullif(name, ''), ' ') AS name,
        trim(nullif(category, ''), ' ') AS category,
        (SELECT number FROM numbers WHERE text = menu_items.price) AS price,
        (SELECT number FROM numbers WHERE text = menu_items.cost) AS cost,
        nullif(is_available, '') AS is_available, nullif(is_vegan, '') AS is_vegan,
        nullif(is_gluten_free, '') AS is_gluten_free, nullif(created_at, '') AS created_at
    FROM menu_items
),
menu_rows AS (
    SELECT *,
        round((price - cost)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS gross_margin,
        round(((price - cost) / nullif(price, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
            AS margin_percentage,
        CASE WHEN price < 10 THEN 'Budget' WHEN price <= 20 THEN 'Standard' ELSE 'Premium' END
            AS price_category
    FROM menu_amounts
),
products AS (
    SELECT id AS menu_item_id, establishment_id, lower(name) AS product, price
    FROM menu_rows WHERE name <> ''
),
listings AS (
    SELECT DISTINCT
        id, make_timestamp(epoch_us(exported_at)) AS exported_at, establishment_id,
        trim(name, ' ') AS name, trim(category, ' ') AS category,
        (SELECT number FROM numbers WHERE text = menu_exports.price) AS price,
        (SELECT number FROM numbers WHERE text = menu_exports.cost) AS cost
    FROM menu_exports
),
responses AS NOT MATERIALIZED (
    SELECT fetch_id, url, make_timestamp(epoch_us(fetched_at)) AS fetched_at, status_code,
        coalesce(status_code >= 400, true) AS failed,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_responses
),
sales AS NOT MATERIALIZED (
    SELECT * FROM responses WHERE NOT failed AND json_type(document) = 'OBJECT'
),
files AS NOT MATERIALIZED (
    SELECT file_id, run_id, file_name, make_timestamp(epoch_us(landed_at)) AS landed_at,
        CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM landed_files
),
-- `source_id` and `arrived_at` are those of the response or the landed file.
documents AS NOT MATERIALIZED (
    SELECT 'feed' AS origin, fetch_id AS source_id, NULL::BIGINT AS run_id, fetched_at AS arrived_at,
        document -> '$.order' AS order_part, document -> '$.items' AS items_part
    FROM sales
    UNION ALL
    SELECT 'landed', file_id, run_id, landed_at,
        if(file_name = 'orders_data.json', document, NULL),
        if(file_name = 'orders_items_data.json', document, NULL)
    FROM files
),
raw_orders AS NOT MATERIALIZED (
    SELECT origin, source_id, run_id, arrived_at,
        if(json_type(o, '$.id') LIKE '%BIGINT', try_cast(o ->> '$.id' AS BIGINT), NULL) AS id,
        if(json_type(o, '$.establishment_id') LIKE '%BIGINT',
           try_cast(o ->> '$.establishment_id' AS BIGINT), NULL) AS establishment_id,
        if(json_type(o, '$.created_at') = 'VARCHAR', o ->> '$.created_at', NULL) AS created_at,
        if(json_type(o, '$.payment_method') = 'VARCHAR', o ->> '$.payment_method', NULL)
            AS payment_method,
        if(json_type(o, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           try_cast(o ->> '$.total_amount' AS DOUBLE), NULL) AS total_amount
    FROM (SELECT *, order_part AS o FROM documents) WHERE json_type(o) = 'OBJECT'
    UNION ALL BY NAME
    SELECT 'history' AS origin, * FROM sales_orders
),
time_parts AS NOT MATERIALIZED (
    SELECT *, regexp_extract(
        created_at,
        '^\s*(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
            || '(?:Z|([+-])(\d\d):(\d\d))?)?\s*$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t
    FROM raw_orders
),
all_orders AS NOT MATERIALIZED (
    SELECT * EXCLUDE (t),
        try_cast(t.day AS DATE)::TIMESTAMP
            + to_hours(('0' || t.h)::INTEGER) + to_minutes(('0' || t.m)::INTEGER)
            + to_seconds(('0' || t.s)::INTEGER) + to_microseconds(rpad(t.fraction, 6, '0')::INTEGER)
            - to_minutes(if(t.sign = '-', -1, 1)
                * (('0' || t.zone_h)::INTEGER * 60 + ('0' || t.zone_m)::INTEGER)) AS order_time,
        order_time::DATE AS order_date,
        strftime(order_time, '%Y-%m') AS order_month,
        hour(order_time)::INTEGER AS order_hour,
        dayname(order_time) AS day_of_week,
        monthname(order_time) AS month_name,
        CASE WHEN order_hour BETWEEN 6 AND 11 THEN 'Manhã'
             WHEN order_hour BETWEEN 12 AND 14 THEN 'Almoço'
             WHEN order_hour BETWEEN 15 AND 18 THEN 'Tarde'
             WHEN order_hour >= 19 THEN 'Noite'
             ELSE 'Fora do horário' END AS day_period,
        coalesce(total_amount::VARCHAR::DECIMAL(38, 9), 0) AS amount
    FROM time_parts
),
order_facts AS NOT MATERIALIZED (
    SELECT origin, source_id, order_time AS created_at, establishment_id, id,
        trim(payment_method, ' ') AS payment_method, total_amount,
        order_date::VARCHAR AS order_date, order_hour, day_of_week, month_name, day_period
    FROM all_orders
),
elements AS NOT MATERIALIZED (
    SELECT *, unnest(json_extract(items_part, '$[*]')) AS i,
        unnest(range(json_array_length(items_part)::BIGINT))::INTEGER AS position
    FROM documents WHERE json_type(items_part) = 'ARRAY'
),
raw_lines AS NOT MATERIALIZED (
    SELECT origin, source_id, run_id, arrived_at, position,
        if(json_type(i, '$.id') LIKE '%BIGINT', try_cast(i ->> '$.id' AS BIGINT), NULL) AS id,
        if(json_type(i, '$.menu_item_id') LIKE '%BIGINT',
           try_cast(i ->> '$.menu_item_id' AS BIGINT), NULL) AS menu_item_id,
        if(json_type(i, '$.order_id') LIKE '%BIGINT', try_cast(i ->> '$.order_id' AS BIGINT), NULL)
            AS order_id,
        if(json_type(i, '$.quantity') LIKE '%BIGINT', try_cast(i ->> '$.quantity' AS BIGINT), NULL)
            AS quantity,
        if(json_type(i, '$.unit_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           try_cast(i ->> '$.unit_price' AS DOUBLE), NULL) AS unit_price
    FROM elements WHERE json_type(i) = 'OBJECT'
    UNION ALL BY NAME
    SELECT 'history' AS origin, * FROM sales_orders_items
),
all_lines AS NOT MATERIALIZED (
    SELECT *, round((quantity * unit_price)::VARCHAR::DECIMAL(38, 18), 2) AS total,
        total::DOUBLE AS total_price
    FROM raw_lines
),
history_orders AS (SELECT DISTINCT * FROM all_orders WHERE origin = 'history'),
history_lines AS (SELECT DISTINCT * FROM all_lines WHERE origin = 'history'),
feed_orders AS (SELECT * FROM all_orders WHERE origin = 'feed'),
feed_lines AS (SELECT * FROM all_lines WHERE origin = 'feed'),
latest_orders AS (
    SELECT * FROM feed_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, source_id DESC) = 1
),
cafe_days AS (
    SELECT establishment_id, order_date, round(sum(amount), 2) AS revenue FROM history_orders
    WHERE establishment_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
baskets AS (
    SELECT DISTINCT order_id, product FROM sales_orders_items JOIN products USING (menu_item_id)
    WHERE order_id IS NOT NULL AND quantity > 0
)
