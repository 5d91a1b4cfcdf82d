-- The runs of absent numbers between a station's archived ones.
SELECT station_id, s_no + 1 AS gap_from, next_no - 1 AS gap_to,
    try_cast(next_no::HUGEINT - s_no - 1 AS BIGINT) AS missing
FROM (
    SELECT *, lead(s_no) OVER (PARTITION BY station_id ORDER BY s_no) AS next_no
    FROM archive_readings
)
WHERE next_no::HUGEINT - s_no > 1
