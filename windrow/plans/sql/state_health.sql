-- Keys, entries, and the live and stale bytes of the write log.
-- uses: live_entries
SELECT 'ok' AS status, count(*) AS key_count,
    (SELECT count(*) FROM state_entries) AS entry_count,
    coalesce(sum(strlen(entry_key || entry_value)), 0)::BIGINT AS live_bytes,
    (SELECT coalesce(sum(strlen(entry_key || entry_value)), 0)::BIGINT FROM state_entries)
        - live_bytes AS stale_bytes
FROM live_entries
