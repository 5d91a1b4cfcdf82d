-- The archive with readings that were archived twice counted once.
SELECT DISTINCT * EXCLUDE (batch_id) FROM archive_readings
