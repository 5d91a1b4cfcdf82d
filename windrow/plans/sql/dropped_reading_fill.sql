-- Linear estimates for gaps of one to five numbers within a minute.
-- uses: clocked_readings
WITH neighbours AS (
    SELECT a, lead(a) OVER (
        PARTITION BY station_id ORDER BY status_timestamp, s_no, humidity, temperature, wind_speed
    ) AS b
    FROM clocked_readings AS a
    WHERE s_no >= 1
),
gaps AS (
    SELECT a, b, b.s_no - a.s_no AS n, unnest(range(1, n)) AS k
    FROM neighbours
    WHERE n BETWEEN 2 AND 6 AND b.status_timestamp - a.status_timestamp <= 60
)
SELECT a.station_id AS station_id, a.status_timestamp AS after_timestamp, a.s_no + k AS s_no,
    a.status_timestamp + (b.status_timestamp - a.status_timestamp) * k // n AS status_timestamp,
    round(a.humidity + (b.humidity::BIGINT - a.humidity) * k / n, 4) AS humidity,
    round(a.temperature + (b.temperature::BIGINT - a.temperature) * k / n, 4) AS temperature,
    round(a.wind_speed + (b.wind_speed::BIGINT - a.wind_speed) * k / n, 4) AS wind_speed
FROM gaps
