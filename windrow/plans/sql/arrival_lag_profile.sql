-- Each station's percentiles of arrival lag, and its out-of-order messages.
-- uses: valid_messages
WITH lags AS (
    SELECT station_id, floor(epoch(arrived_at))::BIGINT - status_timestamp AS lag_s,
        status_timestamp < max(status_timestamp) OVER (
            PARTITION BY station_id ORDER BY arrived_at, partition_id, log_offset
        ) AS is_overtaken,
        count(*) OVER (PARTITION BY station_id ORDER BY lag_s) AS at_or_below,
        count(*) OVER (PARTITION BY station_id) AS total
    FROM (SELECT DISTINCT * EXCLUDE (arrival) FROM valid_messages)
    WHERE status_timestamp BETWEEN 1 AND 4102444799
)
SELECT station_id, count(*) AS messages,
    min(lag_s) FILTER (100 * at_or_below >= 50 * total) AS median_lag_s,
    min(lag_s) FILTER (100 * at_or_below >= 99 * total) AS p99_lag_s,
    max(lag_s) AS max_lag_s,
    count(*) FILTER (is_overtaken) AS out_of_order
FROM lags
GROUP BY station_id
