"""State table that stores the latest value for each key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, unix_micros, unix_millis

from windrow.functions.messages import serialize_reading, station_key
from windrow.operators.ranking import last_per_key
from windrow.operators.skew import LookupTable
from windrow.stores.table import MergeOnReadTable

# Source of a value. For writes in the same millisecond, the higher origin takes precedence.
FROM_ARCHIVE, FROM_LOG, FROM_TOPIC = range(3)

LOG_ORDER = ("written_ms", "segment_id", "byte_offset")

_SCHEMA = "entry_key string, entry_value string, written_ms bigint, origin int, position array<bigint>"
_WRITE_ORDER = ("written_ms", "origin", "position")


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest entry for each key in a write log."""
    return last_per_key(log, ["entry_key"], LOG_ORDER)


def log_to_state_rows(log: DataFrame) -> DataFrame:
    """Convert log entries to state rows, using the segment ID and byte offset as the position."""
    position = array("segment_id", "byte_offset")
    return _to_state_rows(
        log, log.entry_key, log.entry_value, log.written_ms, FROM_LOG, position
    )


def messages_to_state_rows(messages: DataFrame) -> DataFrame:
    """Convert parsed messages to state rows with the station key, raw value and arrival time."""
    position = array(unix_micros("arrived_at"), "partition_id", "log_offset")
    written_ms = unix_millis("arrived_at")
    return _to_state_rows(
        messages, station_key(), messages.msg_value, written_ms, FROM_TOPIC, position
    )


def readings_to_state_rows(readings: DataFrame) -> DataFrame:
    """Convert archived readings to state rows, using the sender's timestamp as the write time."""
    written_ms = col("status_timestamp") * 1000
    value = serialize_reading()
    return _to_state_rows(
        readings, station_key(), value, written_ms, FROM_ARCHIVE, array("s_no")
    )


def _to_state_rows(
    df: DataFrame,
    key: Column,
    value: Column,
    written_ms: Column,
    origin: int,
    position: Column,
) -> DataFrame:
    return df.select(
        key.alias("entry_key"),
        value.alias("entry_value"),
        written_ms.alias("written_ms"),
        lit(origin).alias("origin"),
        position.alias("position"),
    )


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    return last_per_key(writes, ["entry_key"], _WRITE_ORDER)


def _drop_superseded(messages: DataFrame) -> DataFrame:
    """Drop messages that arrived before their station's latest, unless that requires a shuffle."""
    latest = LookupTable.of(
        messages.groupBy("station_id").agg(F.max("arrived_at").alias("_latest"))
    )
    if not latest.is_small:
        return messages
    is_superseded = (col("arrived_at") < col("_latest")).eqNullSafe(True)
    return (
        latest.join(messages, ["station_id"], "left")
        .filter(~is_superseded)
        .drop("_latest")
    )


class StateTable(MergeOnReadTable):
    """Latest row per key. Rows store their write order, so upserts are commutative and idempotent.

    Spark sorts entire rows to deduplicate by key. With ``reads_twice``, a first pass over the
    arrival times filters out superseded messages, so only a few payloads need sorting. This option
    suits batches that are read from a table.
    """

    def __init__(self, spark: SparkSession, path: str, reads_twice: bool = False):
        super().__init__(spark, path, _SCHEMA, _get_latest_writes)
        self._reads_twice = reads_twice

    def store(self, messages: DataFrame, label: str) -> None:
        """Upsert the latest message for each station in a batch."""
        if self._reads_twice and not self.find(label):
            messages = _drop_superseded(messages)
        self.upsert(messages_to_state_rows(messages), label)

    def get(self, key: str) -> str | None:
        """Return the value for a key, or None. The filter is pushed down to the Parquet scan."""
        row = self.read().filter(col("entry_key") == key).first()
        return None if row is None else row.entry_value
