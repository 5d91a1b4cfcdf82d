"""Pack documents into training sequences using least-squares histogram packing."""

import math
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from windrow.functions.columns import nested_literal
from windrow.llm.corpus import select_texts
from windrow.llm.kernels.patterns import Layout, plan_layouts
from windrow.llm.kernels.tokens import Encoding, cut_pieces
from windrow.operators.skew import MAX_SPREAD, lookup_join
from windrow.workspace import store

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_RUN_FIELDS = (
    "run_length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame, encoding: Encoding, max_length: int
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split only if it exceeds ``max_length``.

    Returns one row per piece: ``doc_id``, a zero-based ``piece`` index, its ``start`` in the
    document, its ``length``, and token ``ids`` as little-endian uint32. A null or empty text yields
    one piece containing only the EOS token. Duplicate rows each produce their own pieces.
    """
    return select_texts(documents).mapInArrow(
        partial(cut_pieces, encoding, max_length), _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, max_length: int, n_classes: int = 512) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``max_length``; other
    columns pass through. Only the length histogram is collected to the driver. Non-negative least
    squares fits a repeat count to every pattern of up to three length classes that fills a
    sequence. The counts are rounded, and leftover pieces are packed by best-fit decreasing. The
    plan has a few layouts per length regardless of corpus size, and each piece is placed by its
    rank among pieces of the same length. Ties are broken by a hash of ``doc_id`` and ``piece`` to
    spread out adjacent documents. Empty input returns no rows.

    Placements are computed from numeric keys only and then joined back to the pieces. Partitioning
    full rows by length would concentrate the longest pieces' token IDs in a few tasks' buffers.
    """
    spark = pieces.sparkSession
    indexed = store(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row_id"),
            "length",
            xxhash64("doc_id", "piece").alias("order"),
            struct("*").alias("own"),
        )
    )
    keys = indexed.drop("own")
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    runs = spark.createDataFrame(
        _build_run_table(plan_layouts(histogram, max_length, n_classes))
    )

    ranked = _rank_within_length(
        keys, [histogram.get(length, 0) for length in range(max_length + 1)]
    )
    is_in_run = (col("length") == col("run_length")) & col("rank").between(
        col("first_rank"), col("last_rank")
    )
    placements = ranked.join(broadcast(runs), is_in_run).selectExpr(
        "row_id",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    return lookup_join(indexed, placements, ["row_id"]).select(
        "own.*", "sequence_id", "offset"
    )


def _rank_within_length(pieces: DataFrame, length_counts: list[int]) -> DataFrame:
    """Add each piece's one-based ``rank`` among pieces of the same length.

    Lengths with more than one task's share of the pieces are salted into buckets (``lane``) that
    are numbered independently. There is at most one bucket per length plus one per task.
    """
    n_tasks = min(
        int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SPREAD
    )
    rows_per_task = max(sum(length_counts) / n_tasks, 1)
    n_buckets = nested_literal(
        [math.ceil(count / rows_per_task) for count in length_counts], "array<int>"
    )
    salted = pieces.withColumn("lane", pmod("order", n_buckets[col("length")]))
    bucket_cols = ["length", "lane"]
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy(bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("n_before"))
    )
    local_rank = row_number().over(Window.partitionBy(bucket_cols).orderBy("order"))
    return salted.join(broadcast(offsets), bucket_cols).withColumn(
        "rank", col("n_before") + local_rank
    )


def _build_run_table(layouts: list[Layout]) -> pa.Table:
    """Build a table mapping each run in each layout to the rank range of its pieces."""
    runs, last_ranks, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_rank = last_ranks[length] + 1
            last_ranks[length] += copies * layout.repeats
            runs.append(
                (length, first_rank, last_ranks[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += layout.repeats
    columns = ([run[i] for run in runs] for i in range(len(_RUN_FIELDS)))
    return pa.table(
        [pa.array(values, pa.int64()) for values in columns], names=_RUN_FIELDS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
