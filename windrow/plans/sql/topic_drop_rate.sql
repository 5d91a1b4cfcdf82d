-- Each station's drop rate over its kept messages.
-- uses: kept_messages
SELECT
    station_id,
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    count(*) AS received,
    attempts - received AS dropped,
    100 * dropped::DOUBLE / attempts AS drop_rate_pct
FROM kept_messages
GROUP BY station_id
