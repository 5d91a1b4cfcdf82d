"""Archive of all readings as flat Snappy Parquet, partitioned by date and station group."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from windrow.filesystem import Folder
from windrow.functions.epoch import epoch_to_date
from windrow.operators.skew import lookup_join
from windrow.schemas import READING_SCHEMA, READING_KEY
from windrow.stores.table import Commit, Table

STATION_GROUPS = 8
ROWS_PER_FILE = 20_000_000

PARTITION_COLUMNS = ("reading_date", "station_group")


def reading_date() -> Column:
    """Return a reading's UTC partition date, or null if its timestamp has no valid date."""
    return epoch_to_date("status_timestamp").alias("reading_date")


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Compute the row count, time range and file count per station and date.

    The input must be read directly from an archive so that source file names are available.
    """
    return (
        archive_df.withColumn("file", input_file_name())
        .groupBy("station_id", "reading_date")
        .agg(
            count("*").alias("readings"),
            F.min("status_timestamp").alias("first_timestamp"),
            F.max("status_timestamp").alias("last_timestamp"),
            count_distinct("file").alias("files"),
        )
    )


class Archive(Table):
    """A table of readings partitioned by ``reading_date`` and ``station_group``.

    Stations are hashed into groups because partitioning by station would create millions of small
    files. Files are sorted by station and time, so Parquet statistics allow further pruning.
    An archive must be opened with the same number of groups that it was written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        station_groups: int = STATION_GROUPS,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(
            spark, path, f"{READING_SCHEMA}, reading_date date, station_group int"
        )
        self._station_groups = station_groups
        self._rows_per_file = rows_per_file

    def store(self, messages_df: DataFrame, label: str) -> None:
        """Archive the readings from a batch of accepted messages."""
        self.append(messages_df, label)

    def read_station(self, station_id: int) -> DataFrame:
        """Return one station's readings, scanning only its group's partitions."""
        group = self._group(lit(station_id).cast("bigint"))
        return self.read().filter(
            (col("station_group") == group) & (col("station_id") == station_id)
        )

    def holdings(self, df: DataFrame) -> DataFrame:
        """Return the reading keys in ``df`` that are already archived, pruning by date."""
        # Safe to collect: valid timestamps span fewer than 48,000 days.
        dates = {
            row.reading_date for row in df.select(reading_date()).distinct().collect()
        }
        date_filter = col("reading_date").isin(sorted(dates - {None}))
        if None in dates:
            date_filter |= col("reading_date").isNull()
        archived_keys_df = self.read().filter(date_filter).select(*READING_KEY)
        lookup_keys_df = df.select(*READING_KEY).distinct()
        return lookup_join(
            archived_keys_df, lookup_keys_df, READING_KEY, "left_semi"
        ).distinct()

    def replace_partitions(
        self, df: DataFrame, partitions_df: DataFrame, base_commits: list[Commit]
    ) -> None:
        """Atomically overwrite the given dated partitions of ``base_commits`` with ``df``.

        All rows must belong to those partitions. The new commit has a directory for each
        partition, even an empty one, which supersedes the same partition in earlier commits.
        All other files are unchanged.
        """
        # Safe to collect: there are fewer than 48,000 dates, each with a fixed number of groups.
        partitions = partitions_df.select(*PARTITION_COLUMNS).distinct().collect()

        def add_empty_partitions(commit_dir: Folder) -> None:
            for values in partitions:
                commit_dir.child(
                    "/".join(map("{}={}".format, PARTITION_COLUMNS, values))
                ).make()

        if partitions:
            cutoff = base_commits[-1].number + 1
            self._publish(
                df, range(cutoff, cutoff), None, complete=add_empty_partitions
            )

    def retired_paths(self) -> list[str]:
        """Return superseded commit and partition paths, deletable once no reader needs them."""
        by_commit = self._partition_folders(self.visible_commits()).values()
        stale_paths = [
            path for dirs in by_commit for path, stale in dirs.items() if stale
        ]
        return super().retired_paths() + stale_paths

    def _paths(self, commits: list[Commit]) -> list[str]:
        by_commit = self._partition_folders(commits)
        visible = [
            path
            for dirs in by_commit.values()
            for path, stale in dirs.items()
            if not stale
        ]
        return (
            super()._paths([commit for commit in commits if commit not in by_commit])
            + visible
        )

    def _partition_folders(
        self, commits: list[Commit]
    ) -> dict[Commit, dict[str, bool]]:
        """Map each commit preceding a partition overwrite to ``{partition path: is superseded}``."""

        def list_partitions(commit: Commit) -> set[str]:
            commit_dir = self.folder.child(commit.name)
            dates = (name for name in commit_dir.names() if "=" in name)
            return {
                f"{date}/{group}"
                for date in dates
                for group in commit_dir.child(date).names()
            }

        overwrites = [
            (c.hides.stop, list_partitions(c))
            for c in commits
            if c.hides.stop and not c.hides
        ]
        return {
            commit: {
                f"{self._path(commit)}/{name}": any(
                    name in replaced for replaced in later
                )
                for name in list_partitions(commit)
            }
            for commit in commits
            if (
                later := [
                    replaced
                    for cutoff, replaced in overwrites
                    if commit.number < cutoff
                ]
            )
        }

    def _group(self, station_id: Column) -> Column:
        return pmod(xxhash64(station_id), lit(self._station_groups)).cast("int")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = {
            "reading_date": reading_date(),
            "station_group": self._group(df.station_id),
        }
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        return (
            self._conform(df.withColumns(partition_cols))
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "station_id", "status_timestamp")
            .write.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .options(compression="snappy", maxRecordsPerFile=self._rows_per_file)
        )
