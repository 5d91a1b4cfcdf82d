-- Documents and stations per hour, and the documents without a time field.
SELECT
    CASE WHEN status_timestamp BETWEEN 1 AND 4102444799
        THEN make_timestamp(status_timestamp // 3600 * 3600 * 1000000) END AS hour_start,
    count(*) AS documents,
    count(*) - count(timestamp_dt) AS without_time_field,
    count(DISTINCT station_id) AS station_count
FROM index_documents
GROUP BY hour_start
