-- Each key's spells without a pause of over a minute.
WITH pauses AS (
    SELECT msg_key, arrived_at, epoch_us(arrived_at) - lag(epoch_us(arrived_at))
        OVER (PARTITION BY msg_key ORDER BY arrived_at) AS pause_us
    FROM (SELECT DISTINCT * FROM status_messages WHERE msg_key IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 60000000)
        OVER (PARTITION BY msg_key ORDER BY arrived_at) AS session_no
    FROM pauses
)
SELECT msg_key,
    make_timestamp(epoch_us(min(arrived_at))) AS first_at,
    make_timestamp(epoch_us(max(arrived_at))) AS last_at,
    count(*) AS messages,
    max(pause_us) FILTER (pause_us > 60000000) // 1000 AS outage_ms
FROM numbered
GROUP BY msg_key, session_no
