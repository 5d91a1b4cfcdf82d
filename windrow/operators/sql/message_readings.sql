-- The reading that each text stands for as a message, and the reason if it is invalid.
-- uses: json_documents, json_fields
WITH numbers AS (
    SELECT text, map(list(name), list(truncated)) AS found, bool_or(truncated IS NULL) AS overflows
    FROM json_fields
    WHERE (parent IS NULL AND name IN ('station_id', 's_no', 'status_timestamp'))
        OR (parent = 'weather' AND name IN ('humidity', 'temperature', 'wind_speed'))
    GROUP BY text
),
batteries AS (
    SELECT text, CASE kind WHEN 'null' THEN 'null' ELSE content END AS status
    FROM json_fields
    WHERE parent IS NULL AND name = 'battery_status' AND kind NOT IN ('array', 'object')
)
SELECT
    text,
    if(map_contains(found, 'station_id'), found['station_id'], 0) AS station_id,
    if(map_contains(found, 's_no'), found['s_no'], 0) AS s_no,
    coalesce(status, '') AS battery_status,
    if(map_contains(found, 'status_timestamp'), found['status_timestamp'], 0) AS status_timestamp,
    try_cast(if(map_contains(found, 'humidity'), found['humidity'], 0) AS INT) AS humidity,
    try_cast(if(map_contains(found, 'temperature'), found['temperature'], 0) AS INT) AS temperature,
    try_cast(if(map_contains(found, 'wind_speed'), found['wind_speed'], 0) AS INT) AS wind_speed,
    CASE
        WHEN document IS NULL AND NOT is_blank THEN 'JSON parse error'
        WHEN (map_contains(found, 'station_id') AND map_contains(found, 's_no')) IS NOT TRUE
            THEN 'Missing required fields: station_id or s_no'
        WHEN overflows OR humidity IS NULL OR temperature IS NULL OR wind_speed IS NULL
            THEN 'Value out of range'
    END AS reason
FROM json_documents
LEFT JOIN numbers USING (text)
LEFT JOIN batteries USING (text)
