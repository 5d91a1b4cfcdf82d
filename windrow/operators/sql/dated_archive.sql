-- The archive's rows with the date that each is filed under.
SELECT *,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN DATE '1970-01-01' + (status_timestamp // 86400)::INT END AS reading_date
FROM archive_readings
