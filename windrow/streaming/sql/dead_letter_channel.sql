-- The kept messages whose timestamp has no date.
-- uses: kept_messages
-- omits: error_text, routed_ms
SELECT partition_id, log_offset, coalesce(msg_key, 'null') AS original_key,
    msg_value AS original_value, 3 AS attempts
FROM kept_messages
WHERE status_timestamp NOT BETWEEN 0 AND 4102444799
