-- Each station's kept, redelivered, resent and collided rows.
-- uses: valid_messages, kept_messages
WITH outcomes AS (
    SELECT message.station_id,
        CASE
            WHEN message.arrival = blocker.arrival THEN 'kept'
            WHEN message.arrival > min(message.arrival)
                OVER (PARTITION BY message.partition_id, message.log_offset) THEN 'redelivered'
            WHEN message.status_timestamp = blocker.status_timestamp THEN 'resent'
            ELSE 'collided'
        END AS outcome
    FROM valid_messages AS message
    ASOF JOIN kept_messages AS blocker
        ON message.station_id = blocker.station_id
        AND message.s_no = blocker.s_no
        AND message.arrival >= blocker.arrival
)
SELECT station_id, count(*) AS valid_rows,
    count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'redelivered') AS redelivered,
    count(*) FILTER (outcome = 'resent') AS resent,
    count(*) FILTER (outcome = 'collided') AS collided
FROM outcomes
GROUP BY station_id
