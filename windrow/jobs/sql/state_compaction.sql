-- The log after its closed segments, if there are at least two, are merged.
WITH marked AS (
    SELECT segment_id, byte_offset, written_ms, entry_key, entry_value,
        segment_id < max(segment_id) OVER () AND count(DISTINCT segment_id) OVER () > 2 AS merged
    FROM state_entries
)
SELECT * FROM marked
QUALIFY NOT merged OR row_number() OVER (
    PARTITION BY entry_key, merged ORDER BY written_ms DESC, segment_id DESC, byte_offset DESC
) = 1
