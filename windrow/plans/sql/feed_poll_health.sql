-- The outcomes of each feed's polls per day, and its longest run of failures.
-- uses: reported_polls
WITH placed AS (
    SELECT *, make_timestamp(epoch_us(polled_at))::DATE AS poll_date,
        humidity + temperature_c + wind_speed IS NOT NULL AS is_good,
        row_number() OVER (PARTITION BY station_id, poll_date ORDER BY polled_at, poll_id) AS place
    FROM reported_polls
),
streaks AS (
    SELECT *, place - max(if(is_good, place, 0))
        OVER (PARTITION BY station_id, poll_date ORDER BY place) AS failures
    FROM placed
)
SELECT station_id, poll_date, count(*) AS polls, count(*) FILTER (is_good) AS good,
    count(*) FILTER (http_status IS NULL) AS no_answer,
    count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND NOT is_good) AS bad_bodies,
    max(failures) AS longest_failure_run
FROM streaks
GROUP BY ALL
