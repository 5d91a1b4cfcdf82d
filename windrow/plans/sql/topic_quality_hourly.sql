-- Rejected and alerting rows per hour of arrival.
-- uses: parsed_messages
SELECT date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (reason LIKE 'JSON%') AS parse_errors,
    count(*) FILTER (reason LIKE 'Missing%') AS missing_fields,
    count(*) FILTER (reason LIKE 'Value%') AS out_of_range,
    100 * count(reason)::DOUBLE / messages AS invalid_pct,
    count(*) FILTER (humidity > 70 AND station_id IS NOT NULL AND s_no IS NOT NULL) AS alerts,
    100 * alerts::DOUBLE / messages AS alert_pct
FROM parsed_messages
GROUP BY hour_start
