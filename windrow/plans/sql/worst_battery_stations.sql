-- The ten stations with the most low-battery documents, plus Other.
WITH ranked AS (
    SELECT station_id, count(*) AS n, count(*) FILTER (battery_status = 'low') AS low,
        row_number() OVER (ORDER BY low DESC, station_id) AS position
    FROM index_documents
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT if(position > 10, 'Other', station_id::VARCHAR) AS bucket,
    if(position > 10, NULL, position::INT) AS place,
    count(*) AS station_count, sum(n)::BIGINT AS documents, sum(low)::BIGINT AS low_documents,
    100 * low_documents::DOUBLE / documents AS low_pct
FROM ranked
GROUP BY bucket, place
