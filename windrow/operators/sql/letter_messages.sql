-- The message inside each dead letter; empty if its markers are missing.
SELECT record_id, regexp_extract(envelope, '(?s),"original_value":(.*),"error":"', 1) AS msg_value
FROM dead_letters
