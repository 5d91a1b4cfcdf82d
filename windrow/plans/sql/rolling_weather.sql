-- Trailing five-minute means and the peak gust at each reported second.
-- uses: clocked_readings
SELECT DISTINCT station_id, status_timestamp, count(*) OVER span AS readings,
    avg(humidity) OVER span AS mean_humidity, avg(temperature) OVER span AS mean_temperature,
    max(wind_speed) OVER span AS max_wind_speed
FROM clocked_readings
WINDOW span AS (PARTITION BY station_id ORDER BY status_timestamp RANGE 299 PRECEDING)
