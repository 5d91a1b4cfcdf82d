-- The distinct readings that can be placed in time.
-- uses: distinct_readings
SELECT * FROM distinct_readings WHERE status_timestamp BETWEEN 1 AND 4102444799
