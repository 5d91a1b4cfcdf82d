-- The live entry of every key.
-- uses: live_entries
SELECT entry_key, entry_value, written_ms, segment_id, byte_offset FROM live_entries
