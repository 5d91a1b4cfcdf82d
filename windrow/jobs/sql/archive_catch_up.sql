-- The first message of every reading that the archive lacks.
-- uses: valid_messages
SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN DATE '1970-01-01' + (status_timestamp // 86400)::INT END AS reading_date
FROM valid_messages ANTI JOIN archive_readings USING (station_id, s_no, status_timestamp)
QUALIFY arrival = min(arrival) OVER (PARTITION BY station_id, s_no, status_timestamp)
