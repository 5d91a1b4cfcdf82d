-- Each station's latest reading by its own clock.
-- uses: clocked_readings
SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed
FROM clocked_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY (status_timestamp, s_no, humidity, temperature, wind_speed, battery_status) DESC
) = 1
