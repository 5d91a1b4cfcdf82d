-- What all three stores hold per station after a complete ingest.
-- uses: kept_messages
SELECT station_id, count(*) AS archived, count(*) AS indexed,
    arg_max(msg_value, arrival) AS latest_value
FROM kept_messages
GROUP BY station_id
