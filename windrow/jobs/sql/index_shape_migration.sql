-- One flat, keyed document per reading, from its first document.
SELECT station_id || ':' || s_no || ':' || status_timestamp AS doc_key,
    station_id, s_no, battery_status, status_timestamp,
    coalesce(weather.humidity, humidity) AS humidity,
    coalesce(weather.temperature, temperature) AS temperature,
    coalesce(weather.wind_speed, wind_speed) AS wind_speed,
    CASE WHEN status_timestamp BETWEEN 0 AND 4102444799
        THEN make_timestamp(status_timestamp * 1000000) END AS timestamp_dt,
    count(*) OVER reading AS copies
FROM index_documents
WHERE doc_key IS NOT NULL
WINDOW reading AS (PARTITION BY station_id, s_no, status_timestamp)
QUALIFY doc_id = min(doc_id) OVER reading
