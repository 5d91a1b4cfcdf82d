-- Every poll with the JSON numbers that its successful, strict response reports.
-- uses: json_fields
SELECT
    poll_id, station_id, polled_at, http_status,
    max(digits::DOUBLE) FILTER (name = 'relative_humidity_2m') AS humidity,
    max(digits::DOUBLE) FILTER (name = 'temperature_2m') AS temperature_c,
    max(digits::DOUBLE) FILTER (name = 'wind_speed_10m') AS wind_speed
FROM feed_responses
LEFT JOIN (SELECT * FROM json_fields WHERE is_whole AND parent = 'current' AND kind = 'number')
    ON text = if(http_status = 200, response_body, NULL)
GROUP BY ALL
