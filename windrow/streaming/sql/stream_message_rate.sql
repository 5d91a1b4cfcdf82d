-- Each key's records per minute against its configured rate.
SELECT msg_key, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start,
    count(*) AS messages, messages / 60 AS per_second, 100 * per_second * interval_s AS expected_pct
FROM (SELECT DISTINCT * FROM status_messages WHERE msg_key IS NOT NULL)
LEFT JOIN stations ON msg_key = station_id::VARCHAR
GROUP BY msg_key, minute_start, interval_s
