-- What each station loses and keeps when readings before 2025-03-30 expire, except its newest.
WITH judged AS (
    SELECT station_id,
        if(status_timestamp BETWEEN 1 AND 4102444799, status_timestamp, NULL) AS dated,
        coalesce(dated < least(1743292800, max(dated) OVER (PARTITION BY station_id)), false)
            AS expires
    FROM archive_readings
)
SELECT station_id, count(*) FILTER (expires) AS rows_expired,
    count(*) FILTER (NOT expires) AS rows_after, count(*) FILTER (dated IS NULL) AS undated_rows,
    min(dated) FILTER (NOT expires) AS first_timestamp, max(dated) AS last_timestamp
FROM judged
GROUP BY station_id
