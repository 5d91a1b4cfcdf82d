-- Seconds in which one station id sent numbers that are far apart.
-- uses: clocked_readings
WITH clashes AS (
    SELECT station_id, status_timestamp, count(DISTINCT s_no) AS numbers
    FROM clocked_readings
    WHERE s_no >= 1
    GROUP BY ALL
    HAVING max(s_no) - min(s_no) > 1
)
SELECT station_id, DATE '1970-01-01' + (status_timestamp // 86400)::INT AS reading_date,
    count(*) AS clash_seconds, min(status_timestamp) AS first_timestamp,
    max(status_timestamp) AS last_timestamp, max(numbers) AS max_numbers
FROM clashes
GROUP BY ALL
