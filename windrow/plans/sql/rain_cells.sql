-- The connected area of every wet station in each minute.
-- uses: clocked_readings, nearby_stations
WITH RECURSIVE wet AS (
    SELECT make_timestamp(status_timestamp // 60 * 60 * 1000000) AS minute_start, station_id
    FROM clocked_readings
    GROUP BY ALL
    HAVING avg(humidity) > 70
),
links AS (
    SELECT minute_start, station_id, other_id
    FROM wet
    JOIN nearby_stations USING (station_id)
    JOIN (SELECT minute_start, station_id AS other_id FROM wet) USING (minute_start, other_id)
    WHERE distance_km <= 20
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.minute_start, reached.station_id, links.other_id
    FROM reached
    JOIN links ON links.minute_start = reached.minute_start AND links.station_id = reached.other_id
)
SELECT minute_start, station_id, min(other_id) AS cell_id, count(*) AS cell_size
FROM reached
GROUP BY ALL
