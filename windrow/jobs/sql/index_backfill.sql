-- One flat document per archived row.
SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN make_timestamp(status_timestamp * 1000000) END AS timestamp_dt
FROM archive_readings
