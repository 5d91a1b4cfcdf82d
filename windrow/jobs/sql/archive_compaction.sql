-- Rows and files per station and date before compaction, and the rows after it.
-- uses: dated_archive
-- omits: files_after
SELECT station_id, reading_date, count(*) AS rows_before, count(DISTINCT batch_id) AS files_before,
    count(DISTINCT (s_no, battery_status, status_timestamp, humidity, temperature, wind_speed))
        AS rows_after
FROM dated_archive
GROUP BY ALL
