-- The presence of every configured or actual sender.
WITH heard AS (
    SELECT msg_key AS station_key, epoch_us(max(arrived_at)) AS last_us
    FROM status_messages
    WHERE msg_key IS NOT NULL
    GROUP BY msg_key
)
SELECT station_key, station_id IS NOT NULL AS is_listed, make_timestamp(last_us) AS last_arrival,
    (now_us - last_us) // 1000000 AS quiet_s,
    CASE WHEN last_us IS NULL THEN 'never' WHEN quiet_s > 43200 THEN 'silent' ELSE 'live' END
        AS presence
FROM (
    SELECT *, (SELECT epoch_us(max(arrived_at)) FROM status_messages) AS now_us
    FROM (SELECT station_id, station_id::VARCHAR AS station_key FROM stations)
    FULL JOIN heard USING (station_key)
)
