-- The state after every valid message was written over the recovered log.
-- uses: live_entries, valid_messages
WITH writes AS (
    SELECT entry_key, entry_value, written_ms, 0 AS arrival FROM live_entries
    UNION ALL
    SELECT station_id::VARCHAR, msg_value, floor(epoch_us(arrived_at) / 1000)::BIGINT, arrival
    FROM valid_messages
)
SELECT entry_key, entry_value, written_ms,
    CASE WHEN min(arrival) OVER (PARTITION BY entry_key) > 0 THEN 'inserted'
        WHEN arrival > 0 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM writes
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY written_ms DESC, arrival DESC) = 1
