-- Each rain detection with its nearest feed's latest humidity of the minute before.
-- uses: valid_messages, reported_polls, nearest_feeds
SELECT partition_id, log_offset, detection.station_id, detection.humidity, feed_id,
    poll.humidity AS feed_humidity
FROM (SELECT * FROM valid_messages LEFT JOIN nearest_feeds USING (station_id)) AS detection
LEFT JOIN (SELECT * FROM reported_polls WHERE humidity IS NOT NULL) AS poll
    ON poll.station_id = feed_id
    AND epoch_us(polled_at) BETWEEN epoch_us(arrived_at) - 60000000 AND epoch_us(arrived_at)
WHERE detection.humidity > 70
QUALIFY row_number() OVER (
    PARTITION BY partition_id, log_offset ORDER BY polled_at DESC, poll_id DESC
) = 1
