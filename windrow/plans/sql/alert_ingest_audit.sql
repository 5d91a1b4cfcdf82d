-- Each station's alerts by what the ingest did with their messages.
-- uses: parsed_messages, kept_messages
SELECT station_id, count(*) AS alerts,
    count(*) FILTER (is_kept) AS from_kept,
    count(*) FILTER (reason IS NULL AND NOT is_kept) AS from_skipped,
    count(reason) AS from_invalid
FROM (SELECT *, arrival IN (SELECT arrival FROM kept_messages) AS is_kept FROM parsed_messages)
WHERE humidity > 70 AND station_id IS NOT NULL AND s_no IS NOT NULL
GROUP BY station_id
