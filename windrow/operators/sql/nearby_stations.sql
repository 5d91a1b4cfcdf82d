-- Located stations at most 50 km apart, each with itself too.
WITH located AS (
    SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT
    a.station_id, a.source_kind, b.station_id AS other_id, b.source_kind AS other_kind,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM located AS a
JOIN located AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE distance_km <= 50
