"""Ingest deduplication state: accepted sequence numbers and their arrival times."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from windrow.stores.table import Table

_FIRST, _LAST, _LATEST_SO_FAR = range(3)


class DedupKeyStore(Table):
    """Stores one commit per completed batch, with its arrival time range as commit statistics.

    Keys never expire, so a partition is deduplicated correctly however far it lags. A batch lists
    and scans only the commits that overlap its deduplication window.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "station_id bigint, s_no bigint, arrived_at timestamp"
        )

    def between(self, start_us: int, end_us: int) -> DataFrame | None:
        """Return keys that arrived in this epoch-microsecond range; None if no batch overlaps."""
        recent = takewhile(
            lambda c: c.facts[_LATEST_SO_FAR] >= start_us, self.newest_first()
        )
        commits = [
            c
            for c in recent
            if c.facts[_LAST] >= start_us and c.facts[_FIRST] <= end_us
        ]
        if not commits:
            return None
        bounds = (timestamp_micros(lit(us)) for us in (start_us, end_us))
        return self.read(commits).filter(col("arrived_at").between(*bounds))

    def remember(self, accepted_df: DataFrame, label: str) -> None:
        """Record the accepted keys of a completed batch."""
        arrival = unix_micros("arrived_at")
        last_commit = self.newest()
        running_max = greatest(
            F.max(arrival), lit(last_commit and last_commit.facts[_LATEST_SO_FAR])
        )
        self.append(
            self._conform(accepted_df),
            label,
            [F.min(arrival), F.max(arrival), running_max],
        )
