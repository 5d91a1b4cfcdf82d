-- What became of all rows that arrived until the end of each minute.
-- uses: parsed_messages, kept_messages
WITH flagged AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start, reason,
        arrival IN (SELECT arrival FROM kept_messages) AS is_kept,
        arrival IN (SELECT min(arrival) FROM kept_messages GROUP BY station_id) AS is_debut
    FROM parsed_messages
)
SELECT DISTINCT minute_start, count(*) OVER so_far AS consumed,
    count(reason) OVER so_far AS invalid,
    count(*) FILTER (is_kept) OVER so_far AS processed,
    consumed - invalid - processed AS duplicates_skipped,
    count(*) FILTER (is_debut) OVER so_far AS state_keys
FROM flagged
WINDOW so_far AS (ORDER BY minute_start)
