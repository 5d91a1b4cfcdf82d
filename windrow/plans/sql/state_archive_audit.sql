-- Each key's stored timestamp against the station's last archived one.
-- uses: live_entries, json_fields, clocked_readings
WITH claims AS (
    SELECT text AS entry_value, strict_integer AS state_timestamp
    FROM json_fields
    WHERE is_whole AND parent IS NULL AND name = 'status_timestamp'
        AND strict_integer BETWEEN 1 AND 4102444799
),
archived AS (
    SELECT station_id::VARCHAR AS entry_key, max(status_timestamp) AS archive_timestamp
    FROM clocked_readings
    GROUP BY station_id
)
SELECT entry_key, state_timestamp, archive_timestamp,
    CASE WHEN entry_value IS NULL THEN 'no_state'
        WHEN state_timestamp IS NULL THEN 'unreadable'
        WHEN archive_timestamp IS NULL THEN 'no_archive'
        WHEN state_timestamp < archive_timestamp THEN 'behind'
        WHEN state_timestamp > archive_timestamp THEN 'ahead'
        ELSE 'equal' END AS verdict
FROM live_entries LEFT JOIN claims USING (entry_value) FULL JOIN archived USING (entry_key)
