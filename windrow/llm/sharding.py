"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map."""

import bisect
import heapq
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, when, xxhash64

from windrow.functions.columns import nested_literal
from windrow.llm.corpus import drop_null_doc_ids, text_or_empty
from windrow.llm.versions import VersionStore
from windrow.operators.sequenced import OrderedRows

_SLOT_MAP_SCHEMA = (
    "n_shards int, shards array<int>, slot_bytes array<bigint>, spread_slots array<int>"
)


def record_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for its terminator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards, with each slot's size in bytes at fit time.

    Records are assigned to slots by text hash, so identical texts normally share a shard. Slots
    larger than half the mean shard size are too skewed to balance. They are listed in
    ``spread_slots``, and their records are rehashed with ``doc_id`` as a salt.
    """

    n_shards: int
    shards: list[int]
    slot_bytes: list[int]
    spread_slots: list[int]

    @classmethod
    def fit(
        cls, documents: DataFrame, n_shards: int, n_slots: int = 8_192
    ) -> "SlotMap":
        """Assign slots, largest first, to the least loaded shard. Break ties by lowest index."""
        return cls(0, [0] * n_slots, [0] * n_slots, []).rebalanced(documents, n_shards)

    def rebalanced(
        self,
        documents: DataFrame,
        n_shards: int | None = None,
        tolerance: float = 0.002,
    ) -> "SlotMap":
        """Return a map rebalanced for a changed corpus or shard count, moving few slots.

        Slots move from the largest shard to the smallest until their sizes differ by at most
        ``tolerance`` times the mean shard size, or no slot is small enough to reduce the gap.
        """
        n_shards, n_slots = self.n_shards if n_shards is None else n_shards, len(
            self.shards
        )
        if not 0 < n_shards <= n_slots:
            raise ValueError(f"Expected 1 to {n_slots} shards, got {n_shards}")
        salted_slots = self.spread_slots
        sizes = _bytes_per_slot(documents, n_slots, salted_slots)
        max_slot_bytes = sum(sizes) / n_shards / 2
        if skewed_slots := {
            slot for slot, size in enumerate(sizes) if size > max_slot_bytes
        } - set(salted_slots):
            salted_slots = sorted(skewed_slots.union(salted_slots))
            sizes = _bytes_per_slot(documents, n_slots, salted_slots)
        assignments = [
            shard if shard < min(n_shards, self.n_shards) else None
            for shard in self.shards
        ]
        return SlotMap(
            n_shards,
            _rebalance_slots(assignments, sizes, n_shards, tolerance),
            sizes,
            salted_slots,
        )

    def moves_from(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return ``{slot: (old_shard, new_shard)}`` for each reassigned slot."""
        pairs = enumerate(zip(previous.shards, self.shards, strict=True))
        return {slot: pair for slot, pair in pairs if pair[0] != pair[1]}

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``size``, ``virtual_slot`` and ``shard`` to each row, without a shuffle.

        A null or empty text has size 1. Duplicate rows are preserved and share a shard. Unseen
        documents are also assigned a shard, even if the map was fitted on an empty corpus.
        """
        slot = _virtual_slot(len(self.shards), self.spread_slots)
        with_slots = drop_null_doc_ids(documents).withColumns(
            {"size": record_size(), "virtual_slot": slot}
        )
        shards = nested_literal(self.shards, "array<int>")
        return with_slots.withColumn("shard", shards[col("virtual_slot")])

    def write_shards(self, documents: DataFrame, path: str) -> None:
        """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
        self.assign(documents).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)


class SlotMapStore:
    """Store of immutable slot map versions, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def save(self, slot_map: SlotMap) -> int:
        """Store the map as the next version, and return its number."""
        with self._versions.draft() as folder:
            self._spark.createDataFrame([astuple(slot_map)], _SLOT_MAP_SCHEMA).coalesce(
                1
            ).write.json(folder)
        return self._versions.latest()

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version of the map, defaulting to the latest."""
        folder = self._versions.path(
            self._versions.latest() if version is None else version
        )
        return SlotMap(*self._spark.read.schema(_SLOT_MAP_SCHEMA).json(folder).first())


def with_positions(assigned: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``position`` per shard, ordered by virtual slot and ``doc_id``.

    Large shards are numbered in parallel. The input is scanned several times, so materialize it
    first.
    """
    order_cols = ["virtual_slot", "doc_id"]
    packed = assigned.select(
        "shard", *order_cols, struct(assigned.drop("position")["*"]).alias("own")
    )
    numbered = (
        OrderedRows.of(packed, ["shard"], order_cols)
        .with_running_sum(number=lit(1))
        .rows()
    )
    return numbered.select("own.*", (col("number") - 1).alias("position"))


def _virtual_slot(n_slots: int, salted_slots: list[int]) -> Column:
    text_hash = xxhash64(text_or_empty())
    slot = pmod(text_hash, lit(n_slots))
    if salted_slots:
        rehashed_slot = pmod(
            xxhash64(text_hash, col("doc_id").cast("bigint")), lit(n_slots)
        )
        slot = when(slot.isin(salted_slots), rehashed_slot).otherwise(slot)
    return slot.cast("int")


def _bytes_per_slot(
    documents: DataFrame, n_slots: int, salted_slots: list[int]
) -> list[int]:
    totals = (
        drop_null_doc_ids(documents)
        .groupBy(_virtual_slot(n_slots, salted_slots))
        .agg(F.sum(record_size()))
    )
    sizes = dict(totals.collect())
    return [sizes.get(slot, 0) for slot in range(n_slots)]


def _rebalance_slots(
    assignments: list[int | None], sizes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Assign a shard to each unassigned slot, then balance the shard sizes."""
    assignments = list(assignments)
    loads = [0] * n_shards
    for slot, shard in enumerate(assignments):
        if shard is not None:
            loads[shard] += sizes[slot]
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in loads]
    for slot in sorted(range(len(assignments)), key=lambda slot: -sizes[slot]):
        if sizes[slot] == 0:
            # Empty slots are free to move; assign them round-robin to balance future records.
            assignments[slot] = slot % n_shards
            continue
        if assignments[slot] is None:
            assignments[slot] = shard = load_heap[0][1]
            loads[shard] += sizes[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))
        bisect.insort(slots_by_shard[assignments[slot]], (sizes[slot], slot))

    while (gap := max(loads) - min(loads)) > tolerance * sum(loads) / n_shards:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        index = max(bisect.bisect_left(slots_by_shard[source], (gap // 2 + 1,)) - 1, 0)
        if slots_by_shard[source][index][0] >= gap:
            break
        size, slot = slots_by_shard[source].pop(index)
        bisect.insort(slots_by_shard[target], (size, slot))
        assignments[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )
    return assignments
