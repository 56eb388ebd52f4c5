WITH polls AS (
    SELECT *, lead(fetched_at) OVER till AS next_at,
        row_number() OVER till AS number,
        number - row_number() OVER (PARTITION BY url, failed ORDER BY fetched_at, fetch_id) AS island
    FROM responses WINDOW till AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, first(fetch_id ORDER BY number) AS first_fetch_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, last(next_at ORDER BY number) AS recovered_at,
    count(*) AS failed_polls, count(*) - count(status_code) AS unanswered
FROM polls WHERE failed GROUP BY url, island HAVING count(*) >= 3
