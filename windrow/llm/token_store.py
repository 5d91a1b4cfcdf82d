"""Store a corpus as one array of token ids, with Elias-Fano encoded document boundaries."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from windrow.filesystem import Folder
from windrow.llm.corpus import select_texts
from windrow.llm.kernels.segments import Segment, read_segments, write_segments
from windrow.llm.kernels.tokens import Encoding
from windrow.operators.sequenced import OrderedRows
from windrow.workspace import scratch_tables

_SEGMENT_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, serial bigint, n_documents bigint, "
    "n_tokens bigint, boundary_bytes bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenStore:
    """A token array stored as binary ``segments``, with a ``manifest`` that lists them.

    Tasks write segments directly, so the path must be accessible to PyArrow on every executor.
    The manifest is committed last and lists only files from successful task attempts, so
    orphaned files from a lost executor are never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._segments = f"{path}/segments"
        self._manifest = f"{path}/manifest"

    def write(
        self,
        documents: DataFrame,
        encoding: Encoding,
        tokens_per_segment: int = 1 << 24,
    ) -> None:
        """Tokenize and store texts in ascending ``doc_id`` order, appending an EOS token to each.

        A null or empty text produces only the EOS token. Rows that share a ``doc_id`` are all
        stored, ordered by text. Documents are never split, so a segment may exceed
        ``tokens_per_segment``. An empty corpus produces an empty store. An existing store is
        never overwritten.
        """
        if Folder(self._spark, self._manifest).exists():
            raise FileExistsError(self._manifest)
        partitioned = select_texts(documents).repartitionByRange("doc_id")
        segment_metadata = partitioned.sortWithinPartitions(
            "doc_id", "text"
        ).mapInArrow(
            partial(write_segments, encoding, self._segments, tokens_per_segment),
            _SEGMENT_SCHEMA,
        )
        with scratch_tables(self._spark) as save:
            segments = OrderedRows.of(
                save(segment_metadata), [], ["first_doc_id", "serial"]
            )
            with_end_offsets = segments.with_running_sum(end=col("n_tokens")).rows()
            manifest = with_end_offsets.withColumn(
                "start", col("end") - col("n_tokens")
            ).drop("end")
            manifest.write.parquet(self._manifest)

    def segments(self) -> DataFrame:
        """Read the manifest. ``start`` is the global offset of each segment's first token."""
        return self._spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
            self._manifest
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        segment_files = (
            self.segments().select("file", "start").repartition(n_partitions)
        )
        return segment_files.mapInArrow(
            partial(read_segments, self._segments), _DOCUMENT_SCHEMA
        )

    def find(self, doc_id: int) -> np.ndarray | None:
        """Read only the given document's token ids, or return None if it is not stored."""
        contains_doc_id = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        manifest_entry = (
            self.segments().filter(contains_doc_id).orderBy("start").first()
        )
        if manifest_entry is None:
            return None
        with Segment(self._segments, manifest_entry.file) as segment:
            return segment.find(doc_id)
