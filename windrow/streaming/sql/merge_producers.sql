-- Valid messages and complete feed responses in one schema, in Celsius.
-- uses: valid_messages, reported_polls
SELECT 'topic' AS origin, station_id, status_timestamp, humidity::DOUBLE AS humidity,
    if(source_kind = 'feed', temperature, (temperature::DOUBLE - 32) * 5 / 9) AS temperature_c,
    wind_speed::DOUBLE AS wind_speed
FROM valid_messages LEFT JOIN stations USING (station_id)
UNION ALL
SELECT 'feed', station_id, floor(epoch(polled_at))::BIGINT, humidity, temperature_c, wind_speed
FROM reported_polls
WHERE humidity + temperature_c + wind_speed IS NOT NULL
