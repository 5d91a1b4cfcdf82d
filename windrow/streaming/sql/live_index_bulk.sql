-- The action and document line of every kept message.
-- uses: kept_messages
SELECT partition_id, log_offset, '{"index":{"_index":"weather-status"}}' AS action_line,
    replace(replace(msg_value, chr(13), ' '), chr(10), ' ') AS document_line
FROM kept_messages
