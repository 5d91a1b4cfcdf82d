-- The ingest's counters at every hundredth kept message.
-- uses: valid_messages, kept_messages
WITH flagged AS (
    SELECT arrival, arrived_at,
        arrival IN (SELECT arrival FROM kept_messages) AS is_kept,
        arrival IN (SELECT min(arrival) FROM kept_messages GROUP BY station_id) AS is_debut
    FROM valid_messages
)
SELECT count(*) FILTER (is_kept) OVER so_far AS processed,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    count(*) FILTER (is_debut) OVER so_far AS state_keys,
    count(*) FILTER (NOT is_kept) OVER so_far AS duplicates_skipped
FROM flagged
WINDOW so_far AS (ORDER BY arrival)
QUALIFY is_kept AND processed % 100 = 0
