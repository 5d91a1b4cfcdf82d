"""Deduplicate messages by station and sequence number within a time window.

The window must be short because sequence numbers reset when a station restarts. Only kept
messages start a new window, so whether a message is kept depends on all earlier decisions for its
key. These are computed from arrival times alone; message payloads are never collected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    exists,
    explode,
    size,
    sort_array,
    unix_micros,
    when,
)

from windrow import settings
from windrow.functions.epoch import MICROS_PER_SECOND, MINUTE
from windrow.operators.asof import asof_join
from windrow.operators.key_sets import KeySet
from windrow.operators.ranking import first_per_key
from windrow.operators.skew import LookupTable, lookup_join
from windrow.schemas import SEQUENCE_KEY, RECORD_KEY
from windrow.workspace import materialize, materialize_with_metrics, scratch_tables

DEDUP_WINDOW_S = 20 * MINUTE

_ARRIVAL_KEY = [*SEQUENCE_KEY, "_at"]


class DedupResult(NamedTuple):
    """Messages split by deduplication outcome.

    ``unique`` holds messages whose key occurs once, ``contested`` those whose key repeats, and
    ``winners`` the subset of ``contested`` that is kept.
    """

    unique: DataFrame
    contested: DataFrame
    winners: DataFrame


def deduplicate_messages(
    messages: DataFrame, window_s: int = DEDUP_WINDOW_S
) -> DedupResult:
    """In arrival order, keep each message unless its key was kept in the last ``window_s`` seconds.

    At most one copy of a record is kept. Most keys occur once, so a count identifies them and their
    messages bypass deduplication. This scans the input more than once, so materialize it first.
    """
    n_messages = col("_rivals")
    counts = messages.groupBy(*SEQUENCE_KEY).agg(count("*").alias("_rivals"))
    is_hot_key = n_messages > settings.GROUP_MAX_VALUES.of(messages)
    repeated_keys = counts.filter(n_messages > 1)
    repeated_keys, metrics = materialize_with_metrics(
        repeated_keys, materialize, flooded=count_if(is_hot_key)
    )
    candidates, unique = KeySet.of(repeated_keys, SEQUENCE_KEY).split(messages)
    candidates = materialize(candidates.withColumn("_at", unix_micros("arrived_at")))

    window_us = window_s * MICROS_PER_SECOND
    if metrics["flooded"]:
        hot_rows, regular_rows = KeySet.of(
            repeated_keys.filter(is_hot_key), SEQUENCE_KEY
        ).split(candidates)
        duplicates = _find_duplicates_by_pointer_jumping(
            hot_rows.select(*_ARRIVAL_KEY), window_us
        )
        duplicates = duplicates.unionByName(
            _find_duplicates_by_scan(regular_rows, window_us)
        )
    else:
        duplicates = _find_duplicates_by_scan(candidates, window_us)
    deduplicated = first_per_key(candidates, _ARRIVAL_KEY, RECORD_KEY).join(
        duplicates, _ARRIVAL_KEY, "left_anti"
    )
    return DedupResult(
        *(df.select(*messages.columns) for df in (unique, candidates, deduplicated))
    )


def drop_recent_duplicates(
    messages: DataFrame, window_s: int = DEDUP_WINDOW_S
) -> DataFrame:
    """Return the messages that :func:`deduplicate_messages` keeps."""
    unique, _, deduplicated = deduplicate_messages(messages, window_s)
    return unique.union(deduplicated)


def count_deduplicated(
    messages: DataFrame, window_s: int = DEDUP_WINDOW_S
) -> DataFrame:
    """Count the messages that :func:`deduplicate_messages` keeps per key, as ``n_kept``.

    Counting needs no join back to the messages, so each key's arrivals are reduced only once.
    """
    window_us = window_s * MICROS_PER_SECOND
    arrival_us = unix_micros("arrived_at").alias("_at")
    arrivals = materialize(messages.select(*SEQUENCE_KEY, arrival_us))
    counts = arrivals.groupBy(*SEQUENCE_KEY).count()
    hot_keys = LookupTable.of(
        counts.filter(col("count") > settings.GROUP_MAX_VALUES.of(messages))
    )

    def count_by_scan(regular_rows: DataFrame) -> DataFrame:
        n_kept = size(_kept_arrivals(window_us)).cast("bigint")
        return _collect_arrival_times(regular_rows).select(
            *SEQUENCE_KEY, n_kept.alias("n_kept")
        )

    if hot_keys.is_empty:
        return count_by_scan(arrivals)
    hot_rows = hot_keys.join(arrivals, SEQUENCE_KEY, "left_semi")
    hot_key_counts = (
        hot_rows.subtract(_find_duplicates_by_pointer_jumping(hot_rows, window_us))
        .groupBy(*SEQUENCE_KEY)
        .count()
    )
    return count_by_scan(hot_keys.join(arrivals, SEQUENCE_KEY, "left_anti")).union(
        hot_key_counts
    )


def split_previously_seen(
    messages: DataFrame, existing: DataFrame, window_s: int = DEDUP_WINDOW_S
) -> tuple[DataFrame, DataFrame]:
    """Split messages into new ones and duplicates within ``window_s`` of an ``existing`` message.

    The window extends in both directions: if a record is ingested very late, its later duplicate
    may already be stored.
    """
    arrival_us = unix_micros("arrived_at")
    matching_existing, _ = KeySet.of(messages, SEQUENCE_KEY).split(existing)
    # A key is kept at most once per window, so these sets stay small even for hot keys.
    existing_arrivals = matching_existing.groupBy(*SEQUENCE_KEY).agg(
        collect_set(arrival_us).alias("_kept_at")
    )
    is_duplicate = exists(
        "_kept_at", lambda ts: F.abs(arrival_us - ts) <= window_s * MICROS_PER_SECOND
    )
    joined = lookup_join(messages, existing_arrivals, SEQUENCE_KEY, "left")
    new_messages = joined.filter(~is_duplicate.eqNullSafe(True))
    duplicates = joined.filter(is_duplicate)
    return new_messages.select(*messages.columns), duplicates.select(*messages.columns)


def _collect_arrival_times(arrivals: DataFrame) -> DataFrame:
    """Collect each key's sorted, distinct arrival times. They must fit in a single array."""
    sorted_times = sort_array(collect_set("_at"))
    return arrivals.groupBy(*SEQUENCE_KEY).agg(sorted_times.alias("arrivals"))


def _kept_arrivals(window_us: int) -> Column:
    arrivals = col("arrivals")
    return aggregate(
        arrivals,
        array(arrivals[0]),
        lambda acc, ts: when(
            ts - element_at(acc, -1) > window_us, array_append(acc, ts)
        ).otherwise(acc),
    )


def _find_duplicates_by_scan(arrivals: DataFrame, window_us: int) -> DataFrame:
    """Find duplicates by scanning each key's arrival times in order."""
    duplicate_time = explode(array_except("arrivals", _kept_arrivals(window_us))).alias(
        "_at"
    )
    return (
        _collect_arrival_times(arrivals)
        .filter(size("arrivals") > 1)
        .select(*SEQUENCE_KEY, duplicate_time)
    )


def _find_duplicates_by_pointer_jumping(
    arrivals: DataFrame, window_us: int
) -> DataFrame:
    """Find duplicates for hot keys without collecting a key's arrival times in one task.

    Each arrival points to the first one after its deduplication window. The arrivals reachable
    from the earliest are kept. Each iteration doubles both the known path and the jump length, so
    a full day of arrivals takes seven iterations with the default window.
    """
    arrival_us = col("_at")
    arrivals = materialize(arrivals.distinct())
    jumps = (
        asof_join(
            arrivals, arrivals, SEQUENCE_KEY, -(arrival_us + window_us + 1), -arrival_us
        )
        .select(*_ARRIVAL_KEY, col("match._at").alias("_to"))
        .dropna()
    )
    reachable = materialize(
        arrivals.groupBy(*SEQUENCE_KEY).agg(F.min(arrival_us).alias("_at"))
    )
    with scratch_tables(arrivals.sparkSession) as save:
        while True:
            jumps = save(jumps)
            outgoing_jumps = jumps.join(reachable, _ARRIVAL_KEY, "left_semi")
            frontier = materialize(
                outgoing_jumps.select(*SEQUENCE_KEY, col("_to").alias("_at"))
            )
            if frontier.isEmpty():
                return arrivals.join(reachable, _ARRIVAL_KEY, "left_anti")
            reachable = reachable.unionByName(frontier)
            jumps = _double_jumps(jumps, reachable)


def _double_jumps(jumps: DataFrame, reachable: DataFrame) -> DataFrame:
    """Double the jump length, pruning arrivals that can no longer be on the path.

    Paths merge but never split, so the set of jump targets shrinks with each iteration.
    """
    targets = jumps.select(*SEQUENCE_KEY, col("_to").alias("_at")).distinct()
    first_hops = jumps.join(targets.union(reachable), _ARRIVAL_KEY, "left_semi")
    # All arrivals just before a gap jump to the same target, which skews the join key.
    return lookup_join(
        first_hops.withColumnRenamed("_to", "_via"),
        jumps.withColumnRenamed("_at", "_via"),
        [*SEQUENCE_KEY, "_via"],
    ).drop("_via")
