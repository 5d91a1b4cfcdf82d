-- The latest value of every configured station.
-- uses: live_entries
SELECT station_id, entry_key IS NOT NULL AS is_found, entry_value, written_ms
FROM stations LEFT JOIN live_entries ON entry_key = station_id::VARCHAR
