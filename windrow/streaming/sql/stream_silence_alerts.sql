-- The spells between a configured station's arrivals that exceed ten of its intervals.
WITH signs AS (
    SELECT station_id, interval_s, arrived_at
    FROM stations JOIN status_messages ON msg_key = station_id::VARCHAR
    UNION
    SELECT station_id, interval_s, (SELECT min(arrived_at) FROM status_messages) FROM stations
)
SELECT station_id, make_timestamp(epoch_us(arrived_at)) AS quiet_since,
    make_timestamp(epoch_us(arrived_at) + 10000000::BIGINT * interval_s) AS alert_at,
    lead(quiet_since) OVER (PARTITION BY station_id ORDER BY arrived_at) AS resumed_at
FROM signs
WHERE interval_s >= 1
QUALIFY epoch_us(alert_at)
    < coalesce(epoch_us(resumed_at), (SELECT epoch_us(max(arrived_at)) FROM status_messages))
