"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from windrow import settings
from windrow.workspace import Materializer, materialize, materialize_with_metrics

# Maximum number of tasks a key is spread over, which also bounds the number of hot keys.
MAX_SPREAD = 4_096
# Target bytes per read task, since even a small table may have thousands of partitions.
_BYTES_PER_READ = 1 << 20
# Target rows per block on each side of a block join.
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class HotKeys:
    """The keys whose row count exceeds one task's fair share of a table."""

    matches: Column
    rows: int
    fair_share: int

    @property
    def tasks(self) -> int:
        """The number of tasks needed for the hot keys' rows."""
        return -(-self.rows // self.fair_share)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by counting rows per key in one pre-aggregated pass.

    Returns None if no key is hot. If ``keys`` is empty, all rows form one group.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = min(n_partitions, MAX_SPREAD)
    min_rows = settings.HOT_KEY_MIN_ROWS.of(df)
    key_hash = xxhash64(lit(0), *keys)
    top_counts = dict(
        df.select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(col("count") > min_rows)
        .orderBy(desc("count"))
        .take(max_tasks + 1)
    )
    fair_share = max(min_rows, top_counts.pop(None, 0) // max_tasks)
    hot_counts = {key: count for key, count in top_counts.items() if count > fair_share}
    if not hot_counts:
        return None
    return HotKeys(
        key_hash.isin(list(hot_counts)), sum(hot_counts.values()), fair_share
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to fit the rows in memory, with at least one per core.

    Spark sizes tasks by compressed bytes, which is a poor proxy for in-memory size.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, -(-df.count() // settings.TASK_MAX_ROWS.of(df)))


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key, materialized and sized once for reuse across joins."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, materializer: Materializer = materialize) -> Self:
        """Materialize a DataFrame to shared storage and estimate its size in the same pass."""
        row_bytes = _estimate_value_bytes(struct(*df.columns), df.schema)
        df, metrics = materialize_with_metrics(
            df, materializer, n_bytes=F.sum(row_bytes)
        )
        n_bytes = metrics["n_bytes"] or 0
        return cls(df.coalesce(2 + n_bytes // _BYTES_PER_READ), n_bytes)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, so joins avoid a shuffle."""
        return self.n_bytes <= settings.BROADCAST_MAX_BYTES.of(self.table)

    def select(self, *columns: Column | str) -> Self:
        """Return the lookup table with a subset of its columns, optionally renamed."""
        return replace(self, table=self.table.select(*columns))

    def join(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a DataFrame with potentially skewed keys to the lookup table.

        A small table is broadcast. Otherwise hot keys are salted and their lookup rows are
        replicated for each salt. ``how`` is inner, left, left_semi or left_anti.
        """
        join_keys, lookup_df = list(join_keys), self.table
        if self.is_small:
            return df.join(broadcast(lookup_df), join_keys, how)
        hot_keys = None if df.isStreaming else find_hot_keys(df, join_keys)
        if hot_keys is None:
            return df.join(lookup_df, join_keys, how)
        n_salts = when(hot_keys.matches, 2 * hot_keys.tasks).otherwise(1)
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        salted_df = df.withColumn("_salt", pmod(row_hash, n_salts).cast("int"))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a single-use ``LookupTable``."""
    return LookupTable.of(lookup_df).join(df, join_keys, how)


def block_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-many join on ``join_keys`` and an additional condition.

    Such a join has small inputs but many row pairs, so Spark would give it too few tasks. Each
    key's rows are instead hashed into blocks, and each block pair is distributed independently.
    ``how`` is inner or left_semi; the latter repeats a row for each block in which it has a match.
    The two sides must not share column names other than the join keys.
    """
    block_pair_keys = [*join_keys, "_left_block", "_right_block"]
    tagged_keys_df = left_df.select(*join_keys, lit(True).alias("is_left"))
    tagged_keys_df = tagged_keys_df.union(right_df.select(*join_keys, lit(False)))
    counts_df = tagged_keys_df.groupBy(*join_keys).agg(
        ceil(count_if("is_left") / _BLOCK_ROWS).alias("_n_left"),
        ceil(count_if(~col("is_left")) / _BLOCK_ROWS).alias("_n_right"),
    )
    block_counts = LookupTable.of(counts_df.filter("_n_left > 0 AND _n_right > 0"))
    n_tasks = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_block_pair(df: DataFrame, side: str, other_side: str) -> DataFrame:
        other_block_ids = sequence(lit(0), col(f"_n_{other_side}") - 1)
        return (
            block_counts.join(df, join_keys)
            .withColumn(f"_{side}_block", pmod(xxhash64(*df.columns), f"_n_{side}"))
            .withColumn(f"_{other_side}_block", explode(other_block_ids))
            .drop("_n_left", "_n_right")
            .repartition(n_tasks, *block_pair_keys)
        )

    aliases = {name: f"_other_{name}" for name in block_pair_keys}
    right_blocks_df = (
        partition_by_block_pair(right_df, "right", "left")
        .withColumnsRenamed(aliases)
        .hint("merge")
    )
    key_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    joined_df = partition_by_block_pair(left_df, "left", "right").join(
        right_blocks_df, [*key_conditions, condition], how
    )
    return joined_df.drop("_left_block", "_right_block", *aliases.values())


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    slot_bytes = lit(8)
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    return slot_bytes
