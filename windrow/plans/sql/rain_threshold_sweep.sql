-- Alerts and alerting stations for every humidity threshold.
-- uses: distinct_readings
SELECT threshold::INT AS threshold, count(humidity) AS alerts,
    count(DISTINCT station_id) AS station_count,
    100 * count(humidity)::DOUBLE / (SELECT nullif(count(*), 0) FROM distinct_readings) AS alert_pct
FROM range(101) AS thresholds(threshold)
LEFT JOIN distinct_readings ON humidity > threshold
GROUP BY threshold
