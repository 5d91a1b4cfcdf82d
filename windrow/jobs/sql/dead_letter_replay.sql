-- What a replay does with each dead letter.
-- uses: letter_messages, message_readings
SELECT record_id, station_id, s_no, status_timestamp,
    CASE
        WHEN station_id IS NULL THEN 'unreadable'
        WHEN is_archived THEN 'already_archived'
        WHEN record_id > min(record_id) OVER (PARTITION BY station_id, s_no, status_timestamp)
            THEN 'repeat'
        ELSE 'replayed'
    END AS outcome
FROM letter_messages
LEFT JOIN (SELECT * FROM message_readings WHERE reason IS NULL) ON text = msg_value
LEFT JOIN (
    SELECT DISTINCT station_id, s_no, status_timestamp, true AS is_archived FROM archive_readings
) USING (station_id, s_no, status_timestamp)
