-- Each station's runs of one battery status, with validity intervals.
-- uses: clocked_readings
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY status_timestamp, s_no, battery_status
    ) AS place
    FROM clocked_readings
),
runs AS (
    SELECT station_id, battery_status, min(place) AS first_place,
        min(status_timestamp) AS valid_from, count(*) AS readings
    FROM (
        SELECT *, place - row_number()
            OVER (PARTITION BY station_id, battery_status ORDER BY place) AS run
        FROM placed
    )
    GROUP BY station_id, battery_status, run
)
SELECT station_id, row_number() OVER versions AS version_no, battery_status,
    lag(battery_status) OVER versions AS previous_status,
    valid_from, lead(valid_from) OVER versions AS valid_to, readings
FROM runs
WINDOW versions AS (PARTITION BY station_id ORDER BY first_place)
