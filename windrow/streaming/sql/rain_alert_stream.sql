-- One alert per row with humidity above 70.
-- uses: parsed_messages
-- omits: alert_timestamp
SELECT partition_id, log_offset, msg_key, station_id, s_no, humidity,
    'Rain detected at station ' || station_id || ' (humidity: ' || humidity || '%)' AS message
FROM parsed_messages
WHERE humidity > 70 AND station_id IS NOT NULL AND s_no IS NOT NULL
