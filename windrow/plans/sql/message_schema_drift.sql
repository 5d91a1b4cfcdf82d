-- The fields and JSON types in use per day.
-- uses: json_fields
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
    coalesce(parent, 'root') AS parent, name AS field_name, kind AS json_type,
    count(*) AS messages, make_timestamp(epoch_us(min(arrived_at))) AS first_seen
FROM (SELECT DISTINCT * FROM status_messages)
JOIN json_fields ON text = msg_value
WHERE parent IS NULL OR parent = 'weather'
GROUP BY ALL
