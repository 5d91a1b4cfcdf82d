-- Every distinct reading as a keyed standard message.
-- uses: distinct_readings
SELECT station_id::VARCHAR AS msg_key,
    json_object(
        'station_id', station_id, 's_no', s_no, 'battery_status', battery_status,
        'status_timestamp', status_timestamp,
        'weather',
        json_object('humidity', humidity, 'temperature', temperature, 'wind_speed', wind_speed)
    )::VARCHAR AS msg_value
FROM distinct_readings
