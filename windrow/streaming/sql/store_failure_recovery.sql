-- Per station, the kept messages that a store refused, and what the stores hold after the replay.
-- uses: kept_messages
SELECT station_id,
    count(*) FILTER (NOT is_datable OR hour(make_timestamp(epoch_us(arrived_at))) = 0)
        AS dead_lettered,
    count(*) FILTER (is_datable) AS archived_before, count(*) AS archived, count(*) AS indexed
FROM (SELECT *, status_timestamp BETWEEN 0 AND 4102444799 AS is_datable FROM kept_messages)
GROUP BY station_id
