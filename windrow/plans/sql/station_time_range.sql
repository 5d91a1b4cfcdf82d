-- Station 1's documents of either shape over the default time range.
SELECT doc_id, s_no, battery_status, make_timestamp(status_timestamp * 1000000) AS event_time,
    coalesce(weather.humidity, humidity) AS humidity,
    coalesce(weather.temperature, temperature) AS temperature,
    coalesce(weather.wind_speed, wind_speed) AS wind_speed
FROM index_documents
WHERE station_id = 1
    AND status_timestamp >= epoch(TIMESTAMP '2025-03-26 06:00:00')
    AND status_timestamp < epoch(TIMESTAMP '2025-03-30 00:00:00')
