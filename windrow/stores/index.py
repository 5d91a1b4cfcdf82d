"""Search index storage: the live index, bulk files for a search cluster, and document flattening."""

import json

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from windrow.functions.columns import let
from windrow.functions.epoch import epoch_to_timestamp
from windrow.functions.messages import may_have_missing_field, unsent_fields
from windrow.operators.parsing import with_struct_fields
from windrow.schemas import (
    INDEX_DOCUMENT_SCHEMA,
    MEASURES,
    READING_SCHEMA,
    READING_FIELDS,
    RECORD_KEY,
)
from windrow.stores.table import Commit, Table, verify_equal

# The index that the dashboards read.
INDEX_NAME = "weather-status"
DOCUMENTS_PER_BULK = 50_000

FLAT_DOCUMENT_SCHEMA = f"{READING_SCHEMA}, timestamp_dt timestamp"

# Search cluster field mapping for flat documents.
FIELD_MAPPING = {
    "station_id": {"type": "long"},
    "s_no": {"type": "long"},
    "battery_status": {"type": "keyword"},
    "status_timestamp": {"type": "long"},
    "humidity": {"type": "integer"},
    "temperature": {"type": "integer"},
    "wind_speed": {"type": "integer"},
    "timestamp_dt": {"type": "date", "format": "epoch_second"},
}
MAPPING_FILE = "_mapping.json"


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Normalise nested and flat documents to one flat schema. Nested measures take precedence."""
    measures = {name: coalesce(f"weather.{name}", name) for name in MEASURES}
    return with_time_field(documents_df.withColumns(measures).drop("weather"))


def with_time_field(readings_df: DataFrame) -> DataFrame:
    """Derive ``timestamp_dt``, the field that dashboards filter on."""
    return readings_df.withColumn(
        "timestamp_dt", epoch_to_timestamp("status_timestamp")
    )


def line_digest(document_line: Column) -> Column:
    """Return the binary MD5 digest of a document line, as stored in bulk receipts."""
    return unhex(md5(document_line))


def _bulk_document_line() -> Column:
    return regexp_replace("msg_value", r"[\r\n]", " ")


class LiveIndex(Table):
    """Accepted messages as flat index documents, with their partition, offset and raw payload.

    Dashboards, time-range views and monitors read it like any table of index documents. Fields
    that were missing or null in the payload are stored as null, which excludes them from bucket
    and min/max aggregations.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{INDEX_DOCUMENT_SCHEMA}, partition_id bigint, log_offset bigint, msg_value string"
        super().__init__(spark, path, schema)

    def store(self, messages_df: DataFrame, label: str) -> None:
        """Index a batch of accepted messages."""
        fields = {
            name: when(col("_unsent")[name], None).otherwise(col(name))
            for name in READING_FIELDS
        }
        fields |= {
            "doc_id": xxhash64(*RECORD_KEY),
            "timestamp_dt": fields["status_timestamp"],
        }
        missing_flags = when(may_have_missing_field(), unsent_fields("msg_value"))
        flagged_df = with_struct_fields(
            messages_df, struct(missing_flags.alias("_unsent"))
        )
        self.append(
            flagged_df.withColumns(fields).withColumn("weather", lit(None)), label
        )


class BulkFiles(Table):
    """NDJSON files for a search cluster's bulk API, read back as action/document line pairs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index_name: str = INDEX_NAME,
        documents_per_file: int = DOCUMENTS_PER_BULK,
    ):
        super().__init__(
            spark, path, "bulk_file string, action_line string, document_line string"
        )
        self._action = json.dumps(
            {"index": {"_index": index_name}}, separators=(",", ":")
        )
        self._documents_per_file = documents_per_file

    def store(self, messages_df: DataFrame, label: str) -> None:
        """Write the raw payloads of a batch of accepted messages, one document line each."""
        self.append(
            messages_df.select(_bulk_document_line().alias("document_line")), label
        )

    def export(self, readings_df: DataFrame) -> Commit:
        """Overwrite the files with one flat document per reading, plus a field mapping file."""
        document = struct(
            *READING_FIELDS, col("status_timestamp").alias("timestamp_dt")
        )
        line = to_json(document, {"ignoreNullFields": "false"}).alias("document_line")
        mapping = json.dumps({"mappings": {"properties": FIELD_MAPPING}}, indent=2)
        return self._publish(
            readings_df.select(line),
            hides=range(1, self.next_number()),
            label=None,
            verify=lambda df: verify_equal(
                "documents", readings_df.count(), df.count()
            ),
            complete=lambda commit_dir: commit_dir.child(MAPPING_FILE).write_text(
                mapping
            ),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Keep the action and document lines in one row so they are never split across files.
        pairs_df = df.select(concat(lit(f"{self._action}\n"), "document_line"))
        return pairs_df.write.format("text").option(
            "maxRecordsPerFile", self._documents_per_file
        )

    def _load(self, base_path: str, paths: list[str]) -> DataFrame:
        def pair_lines(lines: Column) -> Column:
            actions, documents = (
                F.filter(lines, lambda _, i: i % 2 == parity) for parity in (0, 1)
            )
            return arrays_zip(actions, documents)

        files_df = self.spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        lines = regexp_extract_all("value", lit(r"([^\n]*+)\n"))
        pairs_df = files_df.select(
            "_metadata.file_path", inline(let(lines, pair_lines))
        )
        return pairs_df.toDF(*self.schema.names)


class BulkReceipts(Table):
    """Maps each bulk document to its source topic record, since bulk lines have no ID."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "partition_id bigint, log_offset bigint, digest binary"
        )

    def store(self, messages_df: DataFrame, label: str) -> None:
        """Record the partition, offset and digest of each accepted message in a batch."""
        self.append(
            messages_df.withColumn("digest", line_digest(_bulk_document_line())), label
        )
