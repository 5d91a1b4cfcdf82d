-- Every invalid row with its reason.
-- uses: parsed_messages
-- omits: routed_ms
SELECT partition_id, log_offset, coalesce(msg_key, 'null') AS original_key,
    msg_value AS original_value, reason
FROM parsed_messages
WHERE reason IS NOT NULL
