-- The first valid message of every station and number.
-- uses: valid_messages
SELECT station_id, s_no, partition_id, log_offset,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_value,
    count(*) OVER pair AS copies,
    count(DISTINCT status_timestamp) OVER pair AS distinct_timestamps
FROM valid_messages
WINDOW pair AS (PARTITION BY station_id, s_no)
QUALIFY arrival = min(arrival) OVER pair
