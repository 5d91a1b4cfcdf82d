-- Readings in both stores, in one only, and stored more than once.
WITH archived AS (
    SELECT station_id, s_no, status_timestamp, count(*) AS in_archive
    FROM archive_readings
    GROUP BY ALL
),
indexed AS (
    SELECT coalesce(station_id, 0) AS station_id, coalesce(s_no, 0) AS s_no,
        coalesce(status_timestamp, 0) AS status_timestamp, count(*) AS in_index
    FROM index_documents
    GROUP BY ALL
)
SELECT station_id,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN DATE '1970-01-01' + (status_timestamp // 86400)::INT END AS reading_date,
    count(in_archive + in_index) AS in_both,
    count(*) - count(in_index) AS archive_only,
    count(*) - count(in_archive) AS index_only,
    coalesce(sum(in_archive - 1), 0)::BIGINT AS archive_extra,
    coalesce(sum(in_index - 1), 0)::BIGINT AS index_extra
FROM archived FULL JOIN indexed USING (station_id, s_no, status_timestamp)
GROUP BY ALL
