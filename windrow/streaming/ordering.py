"""Emit a topic's records in arrival order, even when its partitions are read at different rates."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from windrow import settings
from windrow.stores.table import Commit, CommitLog, Table, get_writer_id
from windrow.streaming.runner import StreamRunner

# Uniquely identifies each row in a queue, including duplicates of the same record.
ROW_ID_COLUMNS = ("batch_no", "row_no")

_DONE = "done"
_N_ROWS, _FIRST_US, _LAST_US = range(3)


class Slice(NamedTuple):
    """Rows in an arrival time range, with ``ROW_ID_COLUMNS`` and a label stable across replays."""

    rows: DataFrame
    label: str
    first_us: int
    last_us: int


SliceHandler = Callable[[Slice], object]


class _Cursor(NamedTuple):
    """Tracks which rows have been emitted.

    Batches before ``first`` are fully emitted. Batches ``first`` through ``last`` are emitted up
    to ``end_us`` (exclusive).
    """

    first: int = 1
    last: int = 0
    end_us: int = 0

    def is_waiting(self) -> Column:
        if self.last < self.first:
            return lit(True)
        return (col("batch_no") > self.last) | ~_arrived_before(self.end_us)


def _arrived_before(end_us: int) -> Column:
    return col("arrived_at") < timestamp_micros(lit(end_us))


class ArrivalQueue:
    """Buffers each micro-batch in a table until all earlier records have been read.

    While the source has a backlog, an unseen partition may hold records of any age. Rows are then
    emitted only if ``n_partitions`` is set and that many partitions have been seen, and only up to
    the watermark: the latest arrival time of the slowest partition. Once the stream has caught up,
    partitions without new records are idle and do not hold back the watermark. All remaining rows
    are flushed when the stream ends. Late records are never dropped; they go into the next slice.

    Rows are emitted in slices of bounded size. Each slice is recorded in a write-ahead log before
    it is processed, so the same slice is replayed after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        n_partitions: int | None = None,
    ):
        self._batches = Table(
            spark, f"{path}/batches", f"{schema}, batch_no int, row_no bigint"
        )
        self._slices = CommitLog(spark, f"{path}/slices")
        self._n_partitions = n_partitions
        self._own: list[Commit] = []
        self._unexamined: list[Commit] = []
        self._latest_us: dict[int, int] = {}

    def follow(
        self,
        stream: DataFrame,
        runner: StreamRunner,
        handler: SliceHandler,
        flush: bool = True,
    ) -> None:
        """Run a stream through the queue. Without ``flush``, pending rows wait for the next run."""

        def process_batch(batch: DataFrame, label: str) -> None:
            self.put(batch, label)
            if (
                self._n_partitions
                and len(watermarks := self._progress()) >= self._n_partitions
            ):
                self.release(handler, min(watermarks))

        for is_last in runner.catch_ups(queue=runner.each_batch(stream, process_batch)):
            self.release(
                handler,
                None if is_last and flush else min(self._progress(), default=None),
            )
            self._unexamined, self._latest_us = [], {}

    def put(self, df: DataFrame, label: str) -> None:
        """Buffer a batch, idempotently per label. This is the only copy made of its rows."""
        row_ids = (lit(self._batches.next_number()), monotonically_increasing_id())
        arrival_us = unix_micros("arrived_at")
        if (batch := self._batches.find(label)) is None:
            stats = [count("*"), F.min(arrival_us), F.max(arrival_us)]
            batch = self._batches.append(
                df.withColumns(dict(zip(ROW_ID_COLUMNS, row_ids))), label, stats
            )
            self._own.append(batch)
        self._unexamined.append(batch)

    def release(self, handler: SliceHandler, end_us: int | None = None) -> None:
        """Emit pending rows that arrived before ``end_us`` (epoch microseconds), or all if None."""
        cursor = self._resume(handler)
        batches = self._waiting(cursor)
        if not batches:
            return
        if end_us is None:
            end_us = max(batch.facts[_LAST_US] for batch in batches) + 1
        for boundary_us in self._cuts(cursor, batches, end_us):
            if cursor.first <= cursor.last:
                boundary_us = max(boundary_us, cursor.end_us)
            label = f"{get_writer_id(batches[0].label)}-{self._slices.next_number()}"
            last_batch_no = max(batches[0].number, cursor.last)
            cursor = self._hand_on(
                self._slices.mark(label, (*cursor, last_batch_no, boundary_us)), handler
            )

    def _progress(self) -> list[int]:
        """Return the latest arrival time of each partition active since the last catch-up."""
        if self._unexamined:
            by_partition = self._batches.read(self._unexamined).groupBy("partition_id")
            for partition, latest_us in by_partition.agg(
                F.max(unix_micros("arrived_at"))
            ).collect():
                self._latest_us[partition] = max(
                    latest_us, self._latest_us.get(partition, latest_us)
                )
            self._unexamined = []
        return list(self._latest_us.values())

    def _resume(self, handler: SliceHandler) -> _Cursor:
        entry = self._slices.newest()
        if entry is None:
            return _Cursor()
        return (
            _Cursor(*entry.facts)
            if entry.label == _DONE
            else self._hand_on(entry, handler)
        )

    def _waiting(self, cursor: _Cursor) -> list[Commit]:
        """Return the batches with pending rows, newest first."""
        return [
            batch
            for batch in self._batches.newest_first(skipped=[range(cursor.first)])
            if batch.facts[_N_ROWS]
            and (batch.number > cursor.last or batch.facts[_LAST_US] >= cursor.end_us)
        ]

    def _cuts(self, cursor: _Cursor, batches: list[Commit], end_us: int) -> list[int]:
        """Return the end time of each slice. The boundaries affect only slice size."""
        ready_batches = [batch for batch in batches if batch.facts[_FIRST_US] < end_us]
        if not ready_batches:
            return []
        df = self._batches.read(ready_batches).filter(
            cursor.is_waiting() & _arrived_before(end_us)
        )
        n_slices = math.ceil(
            sum(b.facts[_N_ROWS] for b in ready_batches)
            / settings.SLICE_MAX_ROWS.of(df)
        )
        if n_slices == 1:
            return [end_us]
        probabilities = [n / n_slices for n in range(1, n_slices)]
        quantiles = percentile_approx(
            unix_micros("arrived_at"), probabilities, 100 * n_slices
        )
        return sorted(
            {
                *(
                    quantile_us + 1
                    for quantile_us in df.agg(quantiles).first()[0] or ()
                ),
                end_us,
            }
        )

    def _hand_on(self, entry: Commit, handler: SliceHandler) -> _Cursor:
        *cursor_fields, last_batch_no, end_us = entry.facts
        cursor = _Cursor(*cursor_fields)
        batches = [
            batch for batch in self._waiting(cursor) if batch.number <= last_batch_no
        ]
        if ready_batches := [
            batch for batch in batches if batch.facts[_FIRST_US] < end_us
        ]:
            df = self._batches.read(ready_batches).filter(
                cursor.is_waiting() & _arrived_before(end_us)
            )
            start_times = (
                b.facts[_FIRST_US] if b.number > cursor.last else cursor.end_us
                for b in ready_batches
            )
            handler(Slice(df, entry.label, min(start_times), end_us - 1))

        pending_batch_nos = (
            batch.number for batch in batches if batch.facts[_LAST_US] >= end_us
        )
        cursor = _Cursor(
            min(pending_batch_nos, default=last_batch_no + 1), last_batch_no, end_us
        )
        self._slices.mark(_DONE, cursor)
        # Retain the latest batch so that its label is recognised if Spark replays it.
        while len(self._own) > 1 and self._own[0].number < cursor.first:
            consumed_batch = self._own.pop(0)
            self._batches.folder.child(consumed_batch.name).remove()
            self._unexamined = [
                batch for batch in self._unexamined if batch != consumed_batch
            ]
        return cursor
