-- The content of each loosely escaped quarantine envelope.
WITH matched AS (
    SELECT record_id, regexp_extract(
        envelope,
        '^\{"original_key":"([^"]*)","original_value":(null|"(?:[^"]|\\")*"),'
            || '"reason":"((?:[^"]|\\")*)","timestamp":(-?\d+)\}$',
        ['key', 'value', 'reason', 'routed']
    ) AS part
    FROM invalid_envelopes
)
SELECT record_id, try_cast(part.routed AS BIGINT) IS NOT NULL AS is_readable,
    CASE WHEN is_readable THEN part.key END AS original_key,
    CASE WHEN is_readable AND part.value <> 'null'
        THEN replace(part.value[2:-2], '\"', '"') END AS original_value,
    CASE WHEN NOT is_readable THEN NULL
        WHEN part.reason LIKE 'JSON parse error%' THEN 'parse_error'
        WHEN part.reason LIKE 'Missing required fields%' THEN 'missing_fields'
        ELSE 'other' END AS reason_class,
    try_cast(part.routed AS BIGINT) AS routed_ms
FROM matched
