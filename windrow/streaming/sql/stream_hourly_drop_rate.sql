-- Each station's drop rate per hour.
SELECT
    station_id,
    make_timestamp(status_timestamp // 3600 * 3600 * 1000000) AS hour_start,
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    count(*) AS received,
    attempts - received AS dropped,
    100 * dropped::DOUBLE / attempts AS drop_rate_pct
FROM index_documents
WHERE station_id IS NOT NULL AND s_no >= 1 AND status_timestamp BETWEEN 1 AND 4102444799
GROUP BY station_id, hour_start
