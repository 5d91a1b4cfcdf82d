-- Redeliveries, offset holes, key skew and split keys per partition.
WITH keys AS (
    SELECT partition_id, msg_key, count(DISTINCT log_offset) AS n,
        count(*) OVER (PARTITION BY msg_key) AS homes
    FROM status_messages
    WHERE msg_key IS NOT NULL
    GROUP BY partition_id, msg_key
),
key_facts AS (
    SELECT partition_id, first(msg_key ORDER BY n DESC, msg_key) AS top_key, max(n) AS top_n,
        count(*) FILTER (homes > 1) AS split_n
    FROM keys
    GROUP BY partition_id
)
SELECT partition_id, count(DISTINCT log_offset) AS records, count(*) - records AS redelivered,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    try_cast(last_offset::HUGEINT - first_offset + 1 - records AS BIGINT) AS missing_offsets,
    count(DISTINCT log_offset) FILTER (msg_key IS NULL) AS keyless,
    top_key, coalesce(top_n, 0) AS top_key_records, coalesce(split_n, 0) AS split_keys
FROM status_messages LEFT JOIN key_facts USING (partition_id)
GROUP BY partition_id, top_key, top_n, split_n
