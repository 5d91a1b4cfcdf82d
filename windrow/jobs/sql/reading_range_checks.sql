-- The archived rows that break a rule, with the names of the rules.
SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
    concat_ws(',',
        CASE WHEN source_kind IS NULL THEN 'station' END,
        CASE WHEN s_no < 1 THEN 's_no' END,
        CASE WHEN battery_status NOT IN ('low', 'medium', 'high', 'N/A') THEN 'battery' END,
        CASE WHEN status_timestamp NOT BETWEEN 1 AND 4102444799 THEN 'timestamp' END,
        CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN temperature NOT BETWEEN 30 AND 120 AND source_kind IS DISTINCT FROM 'feed'
            THEN 'temperature' END,
        CASE WHEN wind_speed NOT BETWEEN 0 AND 150 THEN 'wind' END
    ) AS violations
FROM archive_readings LEFT JOIN stations USING (station_id)
WHERE violations <> ''
