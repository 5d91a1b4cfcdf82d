-- Every row of the topic with its reading, its reason if invalid, and its place in arrival order.
-- uses: message_readings
SELECT
    status_messages.*,
    message_readings.* EXCLUDE (text, reason),
    if(msg_value IS NULL, 'JSON parse error', reason) AS reason,
    row_number() OVER (ORDER BY arrived_at, partition_id, log_offset) AS arrival
FROM status_messages
LEFT JOIN message_readings ON text = msg_value
