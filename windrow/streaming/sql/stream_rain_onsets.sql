-- The messages at which a station's wetness changes, ignoring repeats and late ones.
-- uses: valid_messages
WITH accepted AS (
    SELECT * FROM valid_messages
    WHERE status_timestamp BETWEEN 1 AND 4102444799
    QUALIFY status_timestamp > coalesce(max(status_timestamp) OVER (
        PARTITION BY station_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT station_id, status_timestamp, s_no, humidity,
    if(humidity > 70, 'start', 'stop') AS change_kind
FROM accepted
QUALIFY (humidity > 70)
    <> lag(humidity > 70, 1, false) OVER (PARTITION BY station_id ORDER BY arrival)
