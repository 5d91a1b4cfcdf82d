-- Each archived station's drop rate, by rows and by distinct numbers.
SELECT
    station_id,
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    count(*) AS received,
    attempts - received AS dropped,
    100 * dropped::DOUBLE / attempts AS drop_rate_pct,
    count(DISTINCT s_no) AS distinct_received,
    100 * (attempts - distinct_received)::DOUBLE / attempts AS distinct_drop_rate_pct
FROM archive_readings
GROUP BY station_id
