"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a staging folder, which is committed by a single rename to
``page=PAGE/commit=NUMBER-FROM-UNTIL-LABEL``. A replacement supersedes the commits it was computed
from, those numbered in [FROM, UNTIL); an append supersedes none. The label is an idempotency key,
so a batch replayed after a crash is recognised and skipped. A page holds a fixed number of commits
and a micro-batch lists only the last page, regardless of the length of the history.

This requires a file system with atomic folder renames and a single appending writer per table. A
replacement may run concurrently with that writer.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from windrow.filesystem import Folder

PAGE_COMMITS = 128
# Matches the append commits under a table's folder, which hold each row once despite any rewrites.
APPEND_COMMITS_GLOB = "page=*/commit=?????????-0-0-*"

_PREFIX, _STAGING = "commit=", "_staging"
# The label of a micro-batch or sub-batch: WRITER-BATCH or WRITER-BATCH.PART.
_BATCH_LABEL = re.compile(r"(.+)-(\d+)(?:\.\w+)?")


class VerificationError(RuntimeError):
    """Staged rows failed verification and were not committed."""


class Commit(NamedTuple):
    """A committed write. ``facts`` holds integer metadata available without reading the data."""

    number: int
    hides: range
    label: str
    facts: tuple[int, ...] = ()

    @classmethod
    def from_name(cls, name: str) -> "Commit":
        """Parse a commit from its folder name."""
        base_name, *facts = name.removeprefix(_PREFIX).split("~")
        number, start, stop, label = base_name.split("-", 3)
        return cls(
            int(number), range(int(start), int(stop)), label, tuple(map(int, facts))
        )

    @property
    def page(self) -> str:
        """The name of the page folder that contains the commit."""
        return f"page={self.number // PAGE_COMMITS}"

    @property
    def name(self) -> str:
        """The commit's path relative to the table folder."""
        base_name = f"{self.page}/{_PREFIX}{self.number:09d}-{self.hides.start}-{self.hides.stop}"
        return "~".join([f"{base_name}-{self.label}", *map(str, self.facts)])


def _covered_commit_range(commits: list[Commit]) -> range:
    """Return the range spanning consecutive commits and all they supersede, so none reappears."""
    if not commits:
        return range(0)
    start = min(
        commit.hides.start if commit.hides else commit.number for commit in commits
    )
    return range(start, commits[-1].number + 1)


def verify_equal(description: str, expected: object, actual: object) -> None:
    """Raise ``VerificationError`` if the value read back differs from the expected one."""
    if expected != actual:
        raise VerificationError(f"Expected {expected} {description}, found {actual}")


def get_writer_id(label: str) -> str:
    """Return the label prefix shared by all batches of the same stream."""
    return match[1] if (match := _BATCH_LABEL.fullmatch(label)) else label


class CommitLog:
    """A log of numbered commits in a folder, which is created on the first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known_page = 0

    def newest_first(self, skipped: Sequence[range] = ()) -> Iterator[Commit]:
        """Yield commits outside the ``skipped`` ranges, newest first. Pages are listed lazily."""
        for page in range(self._last_page(), -1, -1):
            first, last = max(page * PAGE_COMMITS, 1), (page + 1) * PAGE_COMMITS - 1
            if any(first in numbers and last in numbers for numbers in skipped):
                continue
            for name in sorted(self.folder.child(f"page={page}").names(), reverse=True):
                commit = Commit.from_name(name) if name.startswith(_PREFIX) else None
                if commit and not any(commit.number in numbers for numbers in skipped):
                    yield commit

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.newest_first(), None)

    def exists(self) -> bool:
        """Return whether the log has any commits."""
        return self.newest() is not None

    def next_number(self) -> int:
        """Return the next commit number."""
        return latest.number + 1 if (latest := self.newest()) else 1

    def find(self, label: str | None) -> Commit | None:
        """Find a commit by label, stopping at an earlier batch of the same stream."""
        if label is None:
            return None
        target = _BATCH_LABEL.fullmatch(label)
        for commit in self.newest_first():
            if commit.label == label:
                return commit
            candidate = target and _BATCH_LABEL.fullmatch(commit.label)
            if (
                candidate
                and candidate[1] == target[1]
                and int(candidate[2]) < int(target[2])
            ):
                break
        return None

    def mark(self, label: str, facts: Sequence[int] = ()) -> Commit:
        """Add a metadata-only commit. Concurrent identical calls get different commit numbers."""
        while True:
            commit = Commit(self.next_number(), range(0), label, tuple(facts))
            if self.folder.child(commit.name).claim():
                return commit

    def _last_page(self) -> int:
        step = 1
        while step:
            if self.folder.child(f"page={self._known_page + step}").exists():
                self._known_page, step = self._known_page + step, 2 * step
            else:
                step //= 2
        return self._known_page


class Table(CommitLog):
    """A table with a declared schema, backed by a commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def was_begun(self) -> bool:
        """Return whether the folder holds a table, even if its first write is still running."""
        return self.folder.child(_STAGING).exists() or self.exists()

    def visible_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        visible, superseded_ranges = [], []
        for commit in self.newest_first(superseded_ranges):
            visible.append(commit)
            if commit.hides:
                superseded_ranges.append(commit.hides)
        return visible[::-1]

    def recent_appends(self) -> list[Commit]:
        """Return the commits since the last replacement."""
        return list(
            takewhile(lambda commit: not commit.hides.stop, self.newest_first())
        )[::-1]

    def retired_paths(self) -> list[str]:
        """Return the paths of superseded commits, safe to delete once no reader needs them."""
        commits = list(self.newest_first())
        visible = set(self.visible_commits())
        return [
            self._path(commit) for commit in reversed(commits) if commit not in visible
        ]

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """Read the given commits, by default the visible ones. Later writes are not included."""
        commits = self.visible_commits() if commits is None else commits
        return self._load(self.folder.path, self._paths(commits))

    def append(
        self, df: DataFrame, label: str | None = None, facts: Sequence[Column] = ()
    ) -> Commit:
        """Append rows, unless a write with this label is already committed.

        ``facts`` are integer aggregates of the rows, observed during the write; null becomes 0.
        """
        return self.find(label) or self._publish(df, range(0), label, facts=facts)

    def replace(
        self,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        based_on: list[Commit] | None = None,
    ) -> Commit:
        """Overwrite the table with ``df``, once the staged rows have passed ``verify``.

        If ``df`` was derived from this table, ``based_on`` lists the consecutive commits that were
        read, and only those are replaced. Replaced files are superseded but not deleted.
        """
        replaced = self.visible_commits() if based_on is None else based_on
        return self._publish(df, _covered_commit_range(replaced), None, verify)

    def fold(self) -> None:
        """Compact the appends since the last replacement into one commit with few files."""
        if len(recent := self.recent_appends()) > 1:
            self.replace(self.read(recent).hint("rebalance"), based_on=recent)

    def _path(self, commit: Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def _paths(self, commits: list[Commit]) -> list[str]:
        """Return one path per fully selected page and one per remaining commit."""
        counts = Counter(
            page for page, _ in {(commit.page, commit.number) for commit in commits}
        )
        names = (c.page if counts[c.page] == PAGE_COMMITS else c.name for c in commits)
        return [f"{self.folder.path}/{name}" for name in dict.fromkeys(names)]

    def _publish(
        self,
        df: DataFrame,
        hides: range,
        label: str | None,
        verify: Callable[[DataFrame], None] | None = None,
        facts: Sequence[Column] = (),
        complete: Callable[[Folder], None] | None = None,
    ) -> Commit:
        write_id = uuid.uuid4().hex
        observation = Observation()
        staging = self.folder.child(f"{_STAGING}/{write_id}")
        if facts:
            df = df.observe(
                observation, *(fact.alias(f"f{i}") for i, fact in enumerate(facts))
            )
        try:
            self._writer(df).save(staging.path)
            if verify is not None:
                verify(self._load(staging.path, [staging.path]))
            if complete is not None:
                complete(staging)
        except Exception:
            staging.remove()
            raise
        metrics = tuple(observation.get[f"f{i}"] or 0 for i in range(len(facts)))
        commit = Commit(self.next_number(), hides, label or write_id, metrics)
        self.folder.child(commit.page).make()
        staging.move_to(self.folder.child(commit.name))
        return commit

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write.format("parquet").option("compression", "snappy")

    def _load(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*self.schema.names)


class MergeOnReadTable(Table):
    """A table that is updated by upserts.

    An upsert only appends its changes; ``merge`` resolves them at read time, so its result must
    not depend on earlier partial merges. Every ``fold_after`` upserts are compacted into one
    commit, and every ``fold_after`` of those are compacted again, so old rows are rarely rewritten.
    Commits written by this instance are deleted one compaction after they are superseded, which
    gives active readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        compaction_threshold: int = 32,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._fold_after = compaction_threshold
        self._written: set[Commit] = set()

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """Read and merge the given commits, by default the visible ones."""
        return self._merge(super().read(commits)).select(*self.schema.names)

    def upsert(
        self, changes: DataFrame, label: str | None = None, facts: Sequence[Column] = ()
    ) -> None:
        """Merge changes into the table, unless a write with this label is already committed."""
        if self.find(label):
            return
        changes = self._conform(changes)
        to_compact = self._due_for_folding()
        df = super().read(to_compact).unionByName(changes) if to_compact else changes
        self._written.add(
            self._publish(
                self._merge(df), _covered_commit_range(to_compact), label, facts=facts
            )
        )
        if to_compact:
            self._remove_own_hidden_commits(spared=to_compact)

    def _due_for_folding(self) -> list[Commit]:
        recent = self.recent_appends()
        if len(recent) < self._fold_after:
            return []
        visible = self.visible_commits()
        return visible if len(visible) >= 2 * self._fold_after else recent

    def _remove_own_hidden_commits(self, spared: list[Commit]) -> None:
        for commit in self._written - {*self.visible_commits(), *spared}:
            self.folder.child(commit.name).remove()
            self._written.remove(commit)
