-- Every key's value at the end of each date with writes.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + (written_ms // 86400000)::INT AS written_on
    FROM state_entries
    WHERE written_ms BETWEEN 0 AND 4102444799999
)
SELECT snapshot_date, entry_key, entry_value, written_ms
FROM (SELECT DISTINCT written_on AS snapshot_date FROM dated)
JOIN dated ON written_on <= snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, entry_key
    ORDER BY written_ms DESC, segment_id DESC, byte_offset DESC
) = 1
