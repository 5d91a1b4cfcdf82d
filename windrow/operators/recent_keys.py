"""Deduplicate each topic partition using state bounded by key count rather than time."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lit

from windrow import settings
from windrow.functions import bitmaps
from windrow.functions.epoch import floor_div
from windrow.kernels.recent_keys import deduplicate_chunk
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import LookupTable, lookup_join
from windrow.schemas import SEQUENCE_KEY, RECORD_KEY
from windrow.workspace import materialize, new_job_folder, store

CAPACITY = 10_000

# Number of preceding records used to estimate a chunk's initial state, as a multiple of capacity.
_WARMUP_FACTOR = 4

_CHUNK_KEY = ["partition_id", "stretch"]
_COLUMNS = [*_CHUNK_KEY, "log_offset", *SEQUENCE_KEY]
_REPLAY_SCHEMA = (
    "partition_id bigint, stretch bigint, log_offset bigint, station_id bigint, s_no bigint, "
    "is_own boolean, at_start boolean, at_end boolean"
)


def drop_recent_keys(messages_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Drop records whose sequence key is among the partition's last ``capacity`` retained keys.

    The rule is sequential, but older records quickly stop affecting the state. Partitions are
    split into bounded chunks and replayed in parallel, each estimating its initial state from
    warm-up records. Each estimate is compared with the previous chunk's actual final state, and
    mismatched chunks are replayed from that state. On convergence, the result is identical to
    that of one consumer per partition. One pass is usually enough, and each pass finalizes at
    least one more chunk. A pass writes only the chunks it replays, so finalized chunks are never
    rewritten.
    """
    chunk_size = settings.GROUP_MAX_VALUES.of(messages_df)
    records_df = _split_into_chunks(messages_df, chunk_size)
    warmup_df = records_df.where(
        col("position") % chunk_size >= chunk_size - _WARMUP_FACTOR * capacity
    )
    spark = messages_df.sparkSession
    path = new_job_folder(messages_df.sparkSession, "stretches")
    pending_df = records_df
    seed_df = _shift_to_next_chunk(warmup_df)
    latest_passes = None
    for pass_no in itertools.count():
        replayed_df = store(
            _replay_chunks(pending_df, seed_df, capacity), f"{path}/pass_no={pass_no}"
        )
        current_df = spark.read.schema(f"{_REPLAY_SCHEMA}, pass_no int").parquet(path)
        if latest_passes is not None:
            current_df = latest_passes.join(current_df, _CHUNK_KEY, "left")
            current_df = current_df.where(
                col("pass_no") == coalesce("last_pass", lit(0))
            )
        # Only chunks that follow one replayed in this pass can have been invalidated.
        carried_state_df = _shift_to_next_chunk(replayed_df.where("at_end"))
        mismatched = LookupTable.of(
            _find_mismatched_chunks(current_df.where("at_start"), carried_state_df)
        )
        if mismatched.is_empty:
            return current_df.where("is_own").select(*RECORD_KEY, *SEQUENCE_KEY)
        pending_df, seed_df = (
            mismatched.join(df, _CHUNK_KEY, "left_semi")
            for df in (records_df, carried_state_df)
        )
        passes_df = mismatched.table.withColumn("last_pass", lit(pass_no + 1))
        passes_df = (
            passes_df if latest_passes is None else passes_df.union(latest_passes.table)
        )
        latest_passes = LookupTable.of(
            passes_df.groupBy(*_CHUNK_KEY).agg(F.max("last_pass").alias("last_pass"))
        )


def _split_into_chunks(messages_df: DataFrame, chunk_size: int) -> DataFrame:
    """Number each partition's distinct records from 0 using bitmap counts, and assign chunks."""
    records_df = materialize(
        messages_df.select(*RECORD_KEY, *SEQUENCE_KEY)
        .distinct()
        .withColumn("word", bitmaps.word("log_offset"))
    )
    words_df = records_df.groupBy("partition_id", "word").agg(
        bitmaps.bits("log_offset").alias("bits")
    )
    running_counts_df = (
        OrderedRows.of(materialize(words_df), ["partition_id"], ["word"])
        .with_running_sum(through_word=bit_count("bits"))
        .rows()
    )
    remaining_in_word = bitmaps.count_at_least(col("bits"), "log_offset")
    return (
        lookup_join(records_df, running_counts_df, ["partition_id", "word"])
        .withColumn("position", col("through_word") - remaining_in_word)
        .withColumn("stretch", floor_div("position", chunk_size))
    )


def _shift_to_next_chunk(df: DataFrame) -> DataFrame:
    return df.withColumn("stretch", col("stretch") + 1).select(*_COLUMNS)


def _replay_chunks(
    records_df: DataFrame, seed_df: DataFrame, capacity: int
) -> DataFrame:
    return (
        records_df.select(*_COLUMNS, lit(True).alias("is_own"))
        .union(seed_df.select(*_COLUMNS, lit(False)))
        .groupBy(*_CHUNK_KEY)
        .applyInPandas(lambda pdf: deduplicate_chunk(pdf, capacity), _REPLAY_SCHEMA)
    )


def _find_mismatched_chunks(
    estimated_state_df: DataFrame, carried_state_df: DataFrame
) -> DataFrame:
    """Return the chunks whose estimated and carried-over states both exist but differ."""
    has_both_states = F.max("is_guessed") & F.max("is_handed")
    return (
        estimated_state_df.select(*_COLUMNS, lit(True).alias("is_guess"))
        .union(carried_state_df.select(*_COLUMNS, lit(False)))
        .groupBy(*_CHUNK_KEY, "log_offset")
        .agg(
            F.max("is_guess").alias("is_guessed"),
            (~F.min("is_guess")).alias("is_handed"),
        )
        .groupBy(*_CHUNK_KEY)
        .agg(
            (has_both_states & F.max(col("is_guessed") != col("is_handed"))).alias(
                "is_wrong"
            )
        )
        .where("is_wrong")
        .select(*_CHUNK_KEY)
    )
