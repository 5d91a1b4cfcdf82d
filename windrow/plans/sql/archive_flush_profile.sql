-- The files that each flush made, one per station and date.
-- uses: dated_archive
SELECT batch_id, sum(n)::BIGINT AS readings, count(*) AS files,
    min(n) AS smallest_file, max(n) AS largest_file,
    min(reading_date) AS first_date, max(reading_date) AS last_date
FROM (SELECT batch_id, station_id, reading_date, count(*) AS n FROM dated_archive GROUP BY ALL)
GROUP BY batch_id
