-- The standard message of every poll that publishes.
-- uses: json_documents, json_fields
WITH measures AS (
    SELECT text,
        trunc(max(digits::DOUBLE) FILTER (name = 'relative_humidity_2m')) AS h,
        floor(max(digits::DOUBLE) FILTER (name = 'temperature_2m') + 0.5) AS t,
        floor(max(digits::DOUBLE) FILTER (name = 'wind_speed_10m') + 0.5) AS w
    FROM json_fields
    WHERE parent = 'current'
    GROUP BY text
),
polls AS (
    SELECT poll_id, station_id, polled_at,
        try_cast(coalesce(h, 0) AS INT) AS humidity,
        try_cast(coalesce(t, 0) AS INT) AS temperature,
        try_cast(coalesce(w, 0) AS INT) AS wind_speed,
        row_number() OVER (PARTITION BY station_id ORDER BY polled_at, poll_id) AS s_no
    FROM feed_responses
    JOIN json_documents ON text = response_body
    LEFT JOIN measures USING (text)
    WHERE http_status = 200 AND (is_blank OR document IS NOT NULL)
        AND humidity IS NOT NULL AND temperature IS NOT NULL AND wind_speed IS NOT NULL
)
SELECT poll_id, station_id, s_no, station_id::VARCHAR AS msg_key,
    json_object(
        'station_id', station_id, 's_no', s_no, 'battery_status', 'N/A',
        'status_timestamp', floor(epoch(polled_at))::BIGINT,
        'weather',
        json_object('humidity', humidity, 'temperature', temperature, 'wind_speed', wind_speed)
    )::VARCHAR AS msg_value
FROM polls
