-- Both panels over the kept messages. What a sender left out or sent as null is null in the index.
-- uses: json_fields, kept_messages
WITH documents AS (
    SELECT if('station_id' IN sent, station_id, NULL) AS station_id,
        if('s_no' IN sent, s_no, NULL) AS s_no,
        if('battery_status' IN strings, battery_status, NULL) AS status
    FROM kept_messages
    JOIN (
        SELECT text, list(name) FILTER (kind <> 'null') AS sent,
            list(name) FILTER (kind = 'string') AS strings
        FROM json_fields WHERE parent IS NULL GROUP BY text
    ) ON text = msg_value
),
statuses AS (
    SELECT status, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, status) > 5 AS is_other
    FROM documents WHERE status IS NOT NULL GROUP BY status
),
placed AS (
    SELECT *, dense_rank() OVER (ORDER BY station_id) > 10 AS is_other
    FROM documents WHERE station_id IS NOT NULL
)
SELECT 'battery' AS panel, if(is_other, 'Other', status) AS bucket, is_other,
    sum(n)::BIGINT AS documents, NULL::BIGINT AS attempts,
    100 * sum(n)::DOUBLE / (SELECT sum(n) FROM statuses) AS pct
FROM statuses GROUP BY 2, 3
UNION ALL
SELECT 'drops', if(is_other, 'Other', station_id::VARCHAR), is_other, count(*),
    try_cast(max(s_no)::HUGEINT - min(s_no) + 1 AS BIGINT) AS attempts,
    100 * (attempts - count(*))::DOUBLE / attempts
FROM placed GROUP BY 2, 3
