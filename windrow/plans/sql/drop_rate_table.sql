-- Drop rates of the ten smallest station ids, and of all other documents pooled.
SELECT
    if(place > 10, 'Other', station_id::VARCHAR) AS bucket,
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    count(*) AS received,
    attempts - received AS dropped,
    100 * dropped::DOUBLE / attempts AS drop_rate_pct
FROM (
    SELECT *, dense_rank() OVER (ORDER BY station_id) AS place
    FROM index_documents
    WHERE station_id IS NOT NULL
)
GROUP BY bucket
