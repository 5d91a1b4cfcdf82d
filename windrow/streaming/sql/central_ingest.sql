-- The archive after ingesting the topic.
-- uses: kept_messages
SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN DATE '1970-01-01' + (status_timestamp // 86400)::INT END AS reading_date
FROM kept_messages
