-- What the archive holds per station and date.
-- uses: dated_archive
-- omits: files
SELECT station_id, reading_date, count(*) AS readings,
    min(status_timestamp) AS first_timestamp, max(status_timestamp) AS last_timestamp
FROM dated_archive
GROUP BY ALL
