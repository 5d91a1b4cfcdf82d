-- The newest entry of every key of the write log.
SELECT * FROM state_entries
QUALIFY row_number() OVER (
    PARTITION BY entry_key ORDER BY written_ms DESC, segment_id DESC, byte_offset DESC
) = 1
