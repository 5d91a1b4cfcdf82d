"""Write a batch to several stores, and isolate the messages that make a write fail."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    assert_true,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from windrow.operators.key_sets import KeySet
from windrow.operators.parsing import with_struct_fields
from windrow.operators.skew import LookupTable
from windrow.schemas import RECORD_KEY
from windrow.stores.table import Commit, Table
from windrow.workspace import scratch_tables

_FAILURE_SCHEMA = "partition_id bigint, log_offset bigint, error_text string"

log = logging.getLogger(__name__)


class Store(Protocol):
    """A sink for the messages accepted by the ingest job."""

    def store(self, messages: DataFrame, label: str) -> None:
        """Write all messages, at most once per label, or raise and write none."""


class Refusal(Exception):
    """A write error with the rejected rows in ``culprits``, like a search cluster's bulk response."""

    def __init__(self, reason: str, rejected_df: DataFrame):
        super().__init__(reason)
        self.culprits = rejected_df


@dataclass(frozen=True)
class ConstrainedStore:
    """A store whose write aborts at the first message for which ``accepts`` is not true."""

    target: Store
    accepts: Column
    violation: str

    def store(self, messages: DataFrame, label: str) -> None:
        """Write the messages, validating each in the task that writes it."""
        # As a plain filter, the check could be pushed down below the joins that select messages.
        check = struct(
            assert_true(self.accepts, self.violation).isNull().alias("_is_checked")
        )
        try:
            self.target.store(
                with_struct_fields(messages, check).filter("_is_checked"), label
            )
        except Exception as error:
            if self.violation not in str(error):
                raise
            raise Refusal(
                self.violation, messages.filter(~self.accepts.eqNullSafe(True))
            ) from error


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], object]]) -> list:
    """Run Spark jobs concurrently, so that a slow one does not block the others."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryingWriter:
    """Writes messages to named stores. Failed writes are recorded in the ``journal`` folder.

    A write is tried up to ``attempts`` times with exponential backoff. If the error identifies the
    rejected messages, only those are retried and the rest are written immediately. Otherwise an
    empty write distinguishes an outage from a bad message, which is isolated by bisection. Each
    split is journaled before its sub-batches are written, so a replayed batch produces the same
    sub-batches under the same labels, even if the store has recovered by then.

    As long as the store accepts empty writes, bisection continues until only rejected messages
    remain. This costs a few writes per rejected message.
    """

    stores: Mapping[str, Store]
    journal: str
    attempts: int = 3
    pause_s: float = 0.25

    def deliver(self, messages: DataFrame, label: str) -> DataFrame | None:
        """Write each message to all stores, or to those in its ``stores`` column if present.

        Returns None if all writes succeeded. Otherwise returns one dead letter per failed message,
        with the ``stores`` it did not reach, ``attempts`` and the last ``error_text``.
        """
        spark = messages.sparkSession

        def write_to_store(name: str) -> list[DataFrame]:
            routed_df = messages
            if "stores" in messages.columns:
                routed_df = messages.filter(array_contains("stores", name))
                if routed_df.isEmpty():
                    return []
            journal = _FailureJournal(spark, f"{self.journal}/{name}", f"{label}.0")
            batch_writer = _StoreBatchWriter(self, self.stores[name], journal)
            entries = batch_writer.write(routed_df, f"{label}.0", self.attempts)
            return (
                [journal.read(entries).withColumn("store", lit(name))]
                if entries
                else []
            )

        failures = sum(
            run_in_parallel(
                spark, (partial(write_to_store, name) for name in self.stores)
            ),
            [],
        )
        if not failures:
            return None
        stores = sort_array(collect_set("store"))
        error = F.max("error_text")
        failed = reduce(DataFrame.union, failures).groupBy(*RECORD_KEY)
        failed = LookupTable.of(
            failed.agg(stores.alias("stores"), error.alias("error_text"))
        )
        candidates = messages.drop("stores")
        if not failed.is_small:
            candidates, _ = KeySet.of(failed.table, RECORD_KEY).split(candidates)
        dead_letters = failed.join(candidates, RECORD_KEY)
        return dead_letters.withColumn("attempts", lit(self.attempts))

    def insist(self, messages: DataFrame, label: str) -> None:
        """Write all messages to all stores, raising from the last error if retries run out."""

        def write_to_store(store: Store) -> None:
            for retries_left in reversed(range(self.attempts)):
                if (error := _try_write(store, messages, label)) is None:
                    return
                self.pause(retries_left)
            raise OSError(
                f"Batch {label} could not be stored: {_summarize_error(error)}"
            ) from error

        run_in_parallel(
            messages.sparkSession,
            (partial(write_to_store, store) for store in self.stores.values()),
        )

    def pause(self, retries_left: int) -> None:
        """Back off before the next attempt, if there is one."""
        if retries_left:
            time.sleep(self.pause_s * 2 ** (self.attempts - 1 - retries_left))


class _FailureJournal(Table):
    """A journal of a store's failed writes. Entries from a batch's earlier runs are listed once."""

    def __init__(self, spark: SparkSession, path: str, first_label: str):
        super().__init__(spark, path, _FAILURE_SCHEMA)
        self._earlier: dict[str, Commit] = {}
        if first := super().find(first_label):
            entries = takewhile(
                lambda entry: entry.number >= first.number, self.newest_first()
            )
            self._earlier = {entry.label: entry for entry in entries}

    def find(self, label: str | None) -> Commit | None:
        """Return an earlier run's entry for this label. A run uses each label only once."""
        return self._earlier.get(label)


class _StoreBatchWriter:
    """Writes one batch to one store."""

    def __init__(self, courier: RetryingWriter, store: Store, journal: Table):
        self._courier = courier
        self._store = store
        self._journal = journal

    def write(self, df: DataFrame, label: str, max_attempts: int) -> list[Commit]:
        """Write the rows, and return journal entries with the keys and errors of any that fail."""
        entry = self._journal.find(label) or self._attempt(df, label, max_attempts)
        if entry is None:
            return []
        if not entry.facts:
            bucket = pmod(xxhash64(lit(label), *RECORD_KEY), lit(2))
            results = (
                self._write_part(df.filter(bucket == i), f"{label}{i}", 1)
                for i in (0, 1)
            )
            return sum(results, [])

        (retries_left,) = entry.facts
        if not retries_left and not _has_multiple_records(df):
            return [entry]
        with scratch_tables(df.sparkSession) as save:
            retry_df, remaining_df = KeySet.of(
                self._journal.read([entry]), RECORD_KEY
            ).split(df, save)
            failures = self._write_part(
                remaining_df, f"{label}a", self._courier.attempts
            )
            if not retries_left:
                return [*failures, entry]
            self._courier.pause(retries_left)
            return failures + self.write(retry_df, f"{label}r", retries_left)

    def _write_part(self, df: DataFrame, label: str, max_attempts: int) -> list[Commit]:
        return [] if df.isEmpty() else self.write(df, label, max_attempts)

    def _attempt(self, df: DataFrame, label: str, max_attempts: int) -> Commit | None:
        """Try the write. Return None on success, or a new journal entry recording the next step."""
        for retries_left in reversed(range(max_attempts)):
            error = _try_write(self._store, df, label)
            if error is None:
                return None
            if isinstance(error, Refusal) and (n_rejected := error.culprits.count()):
                if not retries_left or n_rejected < df.count():
                    return self._blame(error.culprits, label, error, retries_left)
            self._courier.pause(retries_left)
        if (
            _has_multiple_records(df)
            and _try_write(self._store, df.limit(0), f"{label}e") is None
        ):
            return self._journal.mark(label)
        return self._blame(df, label, error, 0)

    def _blame(
        self, df: DataFrame, label: str, error: Exception, retries_left: int
    ) -> Commit:
        failed_df = df.select(
            *RECORD_KEY, lit(_summarize_error(error)).alias("error_text")
        )
        return self._journal.append(failed_df, label, [lit(retries_left)])


def _has_multiple_records(df: DataFrame) -> bool:
    keys_df = df.select(*RECORD_KEY)
    sample = keys_df.take(2)
    return len(sample) == 2 and (
        sample[0] != sample[1] or keys_df.distinct().count() > 1
    )


def _try_write(store: Store, df: DataFrame, label: str) -> Exception | None:
    try:
        store.store(df, label)
    except Exception as error:
        log.warning("Write %s failed: %s", label, _summarize_error(error))
        return error
    return None


def _summarize_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".partition("\n")[0]
