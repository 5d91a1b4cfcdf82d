-- The drop rate of each run in which a station's counter only rises.
-- uses: clocked_readings
WITH marked AS (
    SELECT *, (s_no > lag(s_no) OVER sequence) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT station_id, status_timestamp, s_no FROM clocked_readings WHERE s_no >= 1)
    WINDOW sequence AS (PARTITION BY station_id ORDER BY status_timestamp, s_no)
),
runs AS (
    SELECT *, sum(starts::INT)
        OVER (PARTITION BY station_id ORDER BY status_timestamp, s_no)::BIGINT AS run_no
    FROM marked
)
SELECT
    station_id, run_no,
    min(status_timestamp) AS first_timestamp,
    max(status_timestamp) AS last_timestamp,
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    count(*) AS received,
    attempts - received AS dropped,
    100 * dropped::DOUBLE / attempts AS drop_rate_pct
FROM runs
GROUP BY station_id, run_no
