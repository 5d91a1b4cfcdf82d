"""Deduplicate lines shared by many documents, using an incrementally updated index."""

import math
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from windrow import settings
from windrow.filesystem import Folder
from windrow.functions.columns import nested_literal, let
from windrow.llm.corpus import drop_null_doc_ids, text_hash, select_texts, join_findings
from windrow.llm.expressions import drop_positions
from windrow.llm.kernels.lines import edit_filter, key_lines, probe_filter
from windrow.llm.versions import VersionStore
from windrow.operators.skew import LookupTable, lookup_join
from windrow.workspace import scratch_tables, store

_KEY_COLUMNS = ["key_high", "key_low"]
_KEY_SCHEMA = "key_high bigint, key_low bigint"
_LINE_SCHEMA = f"doc_id bigint, text_hash bigint, line_no int, {_KEY_SCHEMA}"
_TABLE_SCHEMAS = {
    "references": f"{_KEY_SCHEMA}, doc_id bigint, change int",
    "counts": f"{_KEY_SCHEMA}, n_documents bigint, keeper bigint, n_before bigint",
    "filters": "shard int, filter binary",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that define a common line, and the number of cuckoo filter shards.

    A line is keyed by trimming ASCII whitespace and lowercasing A-Z. It is common if the key has
    at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5
    n_shards: int = 256


class LineIndex:
    """Exact reference counts of line keys, with sharded cuckoo filters to prefilter common keys.

    Each insert or delete commits a version with three tables: ``references`` (the key-document
    pairs added or removed), ``counts`` (documents per key) and ``filters`` (updated for keys that
    crossed the threshold). Texts are never modified in place, so deleting documents restores any
    lines that fall below the threshold as a result.
    Each configuration has its own index under ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: LineDedupConfig = LineDedupConfig(),
    ):
        self._spark = spark
        self._rule = config
        index_dir = Folder(spark, path).child(
            "-".join(map(str, ("rule", *astuple(config))))
        )
        self._versions = VersionStore(spark, index_dir.path)

    def insert(self, documents: DataFrame) -> None:
        """Add documents to the index. Each ``doc_id`` counts once per key, even if repeated."""
        added = self._lines(documents).select(*_KEY_COLUMNS, "doc_id").distinct()
        if self._versions.latest():
            existing = self._references(_distinct_doc_ids(documents))
            added = added.join(existing, [*_KEY_COLUMNS, "doc_id"], "left_anti")
        with self._versions.draft() as version_dir:
            added = store(
                added.withColumn("change", lit(1)), f"{version_dir}/references"
            )
            self._commit(
                version_dir, self._tallies().unionByName(_references_to_counts(added))
            )

    def delete(self, documents: DataFrame) -> None:
        """Remove documents from the index. Only ``doc_id`` is required; unknown IDs are ignored."""
        doc_ids = _distinct_doc_ids(documents)
        with self._versions.draft() as version_dir:
            removed = self._references(doc_ids).withColumn("change", lit(-1))
            affected_keys = (
                store(removed, f"{version_dir}/references")
                .select(*_KEY_COLUMNS)
                .distinct()
            )
            # A max cannot be updated incrementally on delete, so re-aggregate the affected keys.
            remaining = lookup_join(
                self._references(affected_keys), doc_ids, ["doc_id"], "left_anti"
            )
            flagged = self._tallies().join(
                affected_keys.withColumn("touched", lit(1)), _KEY_COLUMNS, "left"
            )
            is_unaffected = col("touched").isNull()
            reset_counts = flagged.withColumns(
                {
                    "n_documents": when(is_unaffected, col("n_documents")).otherwise(0),
                    "keeper": when(is_unaffected, col("keeper")),
                }
            )
            self._commit(
                version_dir,
                reset_counts.drop("touched").unionByName(
                    _references_to_counts(remaining)
                ),
            )

    def counts(self) -> DataFrame:
        """Return each key's document count (``n_documents``) and max ``doc_id`` (``keeper``)."""
        return self._table("counts").filter("n_documents > 0").drop("n_before")

    def strip(self, documents: DataFrame) -> DataFrame:
        """Remove each common line from all documents except its ``keeper``, where all copies stay.

        Texts are split and rejoined on line feeds. Adds ``n_lines`` (the count before removal) and
        ``n_dropped``. A null or empty text counts as one empty line and is left unchanged; a text
        with every line removed becomes empty. Duplicate rows get identical results.
        """
        common_keys = self.counts().filter(
            col("n_documents") >= self._rule.min_documents
        )
        with scratch_tables(self._spark) as save:
            candidates = save(self._probe(save(self._lines(documents))))
            lines_to_drop = (
                LookupTable.of(common_keys.select(*_KEY_COLUMNS, "keeper"), save)
                .join(candidates, _KEY_COLUMNS)
                .filter("doc_id != keeper")
                .groupBy("doc_id", "text_hash")
                .agg(collect_set("line_no").alias("dropped"))
            )
            return join_findings(
                documents, lines_to_drop, let(split("text", "\n"), _strip_common_lines)
            )

    def _lines(self, documents: DataFrame) -> DataFrame:
        compute_keys = partial(key_lines, self._rule.min_chars)
        return select_texts(documents, text_hash()).mapInArrow(
            compute_keys, _LINE_SCHEMA
        )

    def _shard(self) -> Column:
        return pmod("key_high", lit(self._rule.n_shards)).cast("int").alias("shard")

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return lines that match their shard's filter, salting skewed shards across replicas."""
        lines = lines.select("*", self._shard())
        shard_sizes = dict(lines.groupBy("shard").count().collect())
        n_tasks = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(
            1,
            min(
                sum(shard_sizes.values()) / n_tasks, settings.GROUP_MAX_VALUES.of(lines)
            ),
        )
        replica_counts = [
            math.ceil(shard_sizes.get(i, 1) / rows_per_task)
            for i in range(self._rule.n_shards)
        ]
        n_replicas = nested_literal(replica_counts, "array<int>")[col("shard")]
        salt = pmod(xxhash64("doc_id", "line_no"), n_replicas).cast("int")
        filters = self._table("filters").withColumn(
            "copy", explode(sequence(lit(0), n_replicas - 1))
        )
        return (
            lines.withColumn("copy", salt)
            .groupBy("shard", "copy")
            .cogroup(filters.groupBy("shard", "copy"))
            .applyInArrow(probe_filter, f"{_LINE_SCHEMA}, shard int, copy int")
        )

    def _table(self, name: str, first_version: int | None = None) -> DataFrame:
        latest = self._versions.latest()
        versions = range(first_version or max(latest, 1), latest + 1)
        paths = [f"{self._versions.path(version)}/{name}" for version in versions]
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def _references(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the active references that match ``lookup_keys`` on all of its columns."""
        changelog = lookup_join(
            self._table("references", 1), lookup_keys, lookup_keys.columns, "left_semi"
        )
        net_changes = changelog.groupBy(*_KEY_COLUMNS, "doc_id").agg(
            F.sum("change").alias("net")
        )
        return net_changes.filter("net > 0").drop("net")

    def _tallies(self) -> DataFrame:
        return self.counts().withColumn("n_before", col("n_documents"))

    def _commit(self, version_dir: str, partial_counts: DataFrame) -> None:
        counts = partial_counts.groupBy(*_KEY_COLUMNS).agg(
            F.sum("n_documents").alias("n_documents"),
            F.max("keeper").alias("keeper"),
            F.sum("n_before").alias("n_before"),
        )
        keys = store(counts, f"{version_dir}/counts").select(
            self._shard(),
            "key_low",
            (col("n_before") >= self._rule.min_documents).alias("was_common"),
            (col("n_documents") >= self._rule.min_documents).alias("is_common"),
        )
        keys_by_shard = keys.filter("was_common OR is_common").groupBy("shard")
        cogrouped = keys_by_shard.cogroup(self._table("filters").groupBy("shard"))
        cogrouped.applyInArrow(edit_filter, _TABLE_SCHEMAS["filters"]).write.parquet(
            f"{version_dir}/filters"
        )


def _distinct_doc_ids(documents: DataFrame) -> DataFrame:
    return drop_null_doc_ids(documents).select(col("doc_id").cast("bigint")).distinct()


def _references_to_counts(references: DataFrame) -> DataFrame:
    return references.selectExpr(
        *_KEY_COLUMNS, "1L AS n_documents", "doc_id AS keeper", "0L AS n_before"
    )


def _strip_common_lines(lines: Column) -> Column:
    dropped = col("dropped")
    stripped_text = array_join(drop_positions(lines, dropped), "\n")
    return struct(
        when(dropped.isNull(), col("document.text"))
        .otherwise(stripped_text)
        .alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
    )
