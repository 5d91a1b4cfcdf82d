-- Each station's weather per minute, hour and day.
-- uses: clocked_readings
SELECT grain, station_id,
    make_timestamp(status_timestamp // length * length * 1000000) AS period_start,
    count(*) AS readings, count(*) FILTER (humidity > 70) AS rain_readings,
    avg(humidity) AS mean_humidity, avg(temperature) AS mean_temperature,
    avg(wind_speed) AS mean_wind_speed, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS length
    FROM clocked_readings
)
GROUP BY ALL
