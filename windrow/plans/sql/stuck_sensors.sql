-- Runs of at least 20 consecutive readings with the same weather.
-- uses: clocked_readings
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY status_timestamp, s_no, humidity, temperature, wind_speed
    ) AS place
    FROM clocked_readings
),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY station_id, humidity, temperature, wind_speed ORDER BY place
    ) AS run
    FROM placed
)
SELECT station_id, min(status_timestamp) AS first_timestamp, arg_min(s_no, place) AS first_s_no,
    humidity, temperature, wind_speed, max(status_timestamp) AS last_timestamp, count(*) AS readings
FROM runs
GROUP BY station_id, humidity, temperature, wind_speed, run
HAVING count(*) >= 20
