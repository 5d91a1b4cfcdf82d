-- The flat reading of every valid record.
-- uses: valid_messages
SELECT DISTINCT partition_id, log_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed
FROM valid_messages
