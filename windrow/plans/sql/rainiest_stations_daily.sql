-- Each date's ten stations with the highest share of rain readings.
-- uses: clocked_readings
WITH days AS (
    SELECT DATE '1970-01-01' + (status_timestamp // 86400)::INT AS reading_date, station_id,
        count(*) AS readings, count(*) FILTER (humidity > 70) AS rain_readings,
        100 * rain_readings::DOUBLE / readings AS rain_pct
    FROM clocked_readings
    GROUP BY reading_date, station_id
    HAVING readings >= 30 AND rain_readings > 0
)
SELECT reading_date,
    row_number() OVER (
        PARTITION BY reading_date ORDER BY rain_pct DESC, rain_readings DESC, station_id
    )::INT AS place,
    station_id, readings, rain_readings, rain_pct
FROM days
QUALIFY place <= 10
