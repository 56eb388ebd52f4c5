SELECT url, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start,
    count(*) AS polls, count(*) FILTER (failed) AS failed_polls
FROM (SELECT url, fetched_at, failed, unnest([0, 1, 2, 3]) AS back FROM responses)
GROUP BY url, window_start HAVING failed_polls >= 3 AND 2 * failed_polls >= polls
