"""Explicit schemas for the tables that Windrow reads. Schema inference is never used."""

MEASURES = ("humidity", "temperature", "wind_speed")
READING_FIELDS = ("station_id", "s_no", "battery_status", "status_timestamp", *MEASURES)

# Sequence numbers reset when a station restarts, so the key includes the timestamp.
READING_KEY = ("station_id", "s_no", "status_timestamp")
SEQUENCE_KEY = ("station_id", "s_no")
RECORD_KEY = ("partition_id", "log_offset")
ARRIVAL_ORDER = ("arrived_at", *RECORD_KEY)

READING_SCHEMA = (
    "station_id bigint, s_no bigint, battery_status string, status_timestamp bigint, "
    "humidity int, temperature int, wind_speed int"
)
TOPIC_RECORD_SCHEMA = "partition_id bigint, log_offset bigint, arrived_at timestamp, msg_key string, msg_value string"
PARSED_RECORD_SCHEMA = f"{TOPIC_RECORD_SCHEMA}, {READING_SCHEMA}, reason string"
KEYED_MESSAGE_SCHEMA = "msg_key string, msg_value string"
ENVELOPE_RECORD_SCHEMA = (
    "record_id bigint, arrived_at timestamp, msg_key string, envelope string"
)
FEED_RESPONSE_SCHEMA = "poll_id bigint, station_id bigint, polled_at timestamp, http_status int, response_body string"
STATE_ENTRY_SCHEMA = "segment_id bigint, byte_offset bigint, written_ms bigint, entry_key string, entry_value string"
INDEX_DOCUMENT_SCHEMA = (
    "doc_id bigint, station_id bigint, s_no bigint, battery_status string, "
    "status_timestamp bigint, weather struct<humidity: int, temperature: int, wind_speed: int>, "
    "humidity int, temperature int, wind_speed int, timestamp_dt bigint"
)
STATION_SCHEMA = "station_id bigint, source_kind string, interval_s int, latitude double, longitude double"

TABLE_SCHEMAS = {
    "status_messages": TOPIC_RECORD_SCHEMA,
    "archive_readings": f"{READING_SCHEMA}, batch_id bigint",
    "index_documents": INDEX_DOCUMENT_SCHEMA,
    "state_entries": STATE_ENTRY_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "invalid_envelopes": ENVELOPE_RECORD_SCHEMA,
    "dead_letters": ENVELOPE_RECORD_SCHEMA,
    "stations": STATION_SCHEMA,
}
