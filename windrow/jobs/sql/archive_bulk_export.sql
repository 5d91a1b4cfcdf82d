-- The two bulk lines of every archived row.
-- omits: bulk_file
SELECT '{"index":{"_index":"weather-status"}}' AS action_line,
    json_object(
        'station_id', station_id, 's_no', s_no, 'battery_status', battery_status,
        'status_timestamp', status_timestamp, 'humidity', humidity, 'temperature', temperature,
        'wind_speed', wind_speed, 'timestamp_dt', status_timestamp
    )::VARCHAR AS document_line
FROM archive_readings
