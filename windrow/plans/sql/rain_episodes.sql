-- Runs of wet seconds without a dry one or a pause of over a minute.
-- uses: clocked_readings
WITH seconds AS (
    SELECT station_id, status_timestamp, max(humidity) AS peak,
        lag(max(humidity)) OVER sequence > 70
            AND status_timestamp - lag(status_timestamp) OVER sequence <= 60 AS continues
    FROM clocked_readings
    GROUP BY station_id, status_timestamp
    WINDOW sequence AS (PARTITION BY station_id ORDER BY status_timestamp)
),
wet AS (
    SELECT *, max(status_timestamp) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY station_id ORDER BY status_timestamp) AS start_timestamp
    FROM seconds
    WHERE peak > 70
)
SELECT station_id, start_timestamp, max(status_timestamp) AS end_timestamp,
    count(*) AS wet_seconds, max(peak) AS peak_humidity
FROM wet
GROUP BY ALL
