-- Each sensor's median differences from its nearest feed.
-- uses: clocked_readings, nearest_feeds
WITH polls AS (
    SELECT * FROM clocked_readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, status_timestamp
        ORDER BY s_no DESC, humidity DESC, temperature DESC
    ) = 1
)
SELECT sensor.station_id, feed_id, distance_km, count(*) AS pairs,
    round(median(sensor.humidity::DOUBLE - poll.humidity), 4) AS humidity_bias,
    round(median((sensor.temperature::DOUBLE - 32) * 5 / 9 - poll.temperature), 4)
        AS temperature_bias_c
FROM (SELECT * FROM clocked_readings JOIN nearest_feeds USING (station_id)) AS sensor
ASOF JOIN polls AS poll
    ON feed_id = poll.station_id AND sensor.status_timestamp >= poll.status_timestamp
WHERE source_kind = 'sensor' AND sensor.status_timestamp - poll.status_timestamp <= 60
GROUP BY ALL
