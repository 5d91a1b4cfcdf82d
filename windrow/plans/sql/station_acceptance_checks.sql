-- Each sensor's observed shares against the expected ones.
-- uses: distinct_readings
WITH checks AS (
    SELECT station_id, count(*) AS readings, max(s_no)::HUGEINT - min(s_no) + 1 AS span,
        unnest(['battery_low', 'battery_medium', 'battery_high', 'rain', 'drop']) AS check_name,
        unnest([30, 40, 30, 30, 10]) AS expected_pct,
        unnest([
            count_if(battery_status = 'low'), count_if(battery_status = 'medium'),
            count_if(battery_status = 'high'), count_if(humidity > 70), span - count(DISTINCT s_no)
        ]) AS part,
        unnest([readings, readings, readings, readings, span]) AS whole
    FROM distinct_readings JOIN stations USING (station_id)
    WHERE source_kind = 'sensor'
    GROUP BY station_id
)
SELECT station_id, check_name, readings, 100 * part::DOUBLE / whole AS observed_pct, expected_pct,
    abs(100 * part - expected_pct * whole) <= 5 * whole AS passed
FROM checks
