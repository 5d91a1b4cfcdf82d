-- The latest value of every key.
-- uses: live_entries
SELECT entry_key, entry_value FROM live_entries
