-- Each located station's nearest feed within 50 km.
-- uses: nearby_stations
SELECT station_id, source_kind, other_id AS feed_id, distance_km
FROM nearby_stations
WHERE other_kind = 'feed'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, other_id) = 1
