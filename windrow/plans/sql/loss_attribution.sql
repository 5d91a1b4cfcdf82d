-- Each station's missing numbers: dead-lettered, only indexed, or unexplained.
-- uses: json_fields
WITH spans AS (
    SELECT station_id, min(s_no) AS low, max(s_no) AS high,
        high - low + 1 - count(DISTINCT s_no) AS missing
    FROM archive_readings
    WHERE s_no >= 1
    GROUP BY station_id
),
sightings AS (
    SELECT max(strict_integer) FILTER (name = 'station_id') AS station_id,
        max(strict_integer) FILTER (name = 's_no') AS s_no, true AS is_letter
    FROM json_fields
    WHERE is_whole AND parent = 'original_value' AND text IN (SELECT envelope FROM dead_letters)
    GROUP BY text
    UNION ALL
    SELECT station_id, s_no, false FROM index_documents
),
explained AS (
    SELECT station_id, s_no, bool_or(is_letter) AS is_letter
    FROM sightings ANTI JOIN archive_readings USING (station_id, s_no)
    GROUP BY ALL
)
SELECT station_id, missing,
    count(*) FILTER (is_letter AND s_no BETWEEN low AND high) AS dead_lettered,
    count(*) FILTER (NOT is_letter AND s_no BETWEEN low AND high) AS index_only,
    missing - dead_lettered - index_only AS unexplained
FROM spans LEFT JOIN explained USING (station_id)
GROUP BY station_id, missing
