"""Running totals of the records consumed by the ingest job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from windrow.functions.epoch import MINUTE, period_start
from windrow.operators.sequenced import OrderedRows
from windrow.stores.table import MergeOnReadTable
from windrow.workspace import materialize


class Totals(NamedTuple):
    """``consumed`` sums the next three fields; ``state_keys`` counts stations with accepted rows."""

    consumed: int
    invalid: int
    processed: int
    duplicates_skipped: int
    state_keys: int


_COUNT_FIELDS = Totals._fields[:-1]


def _merge(rows: DataFrame) -> DataFrame:
    minute = when(col("station_id").isNull(), col("minute_start"))
    sums = (F.sum(name).alias(name) for name in _COUNT_FIELDS)
    first_minute = F.min("minute_start").alias("minute_start")
    return rows.groupBy("station_id", minute).agg(first_minute, *sums)


class RunningTotals(MergeOnReadTable):
    """Stores one row of counts per arrival minute and one row per station with its first minute.

    Both merges are order-independent, so a late record corrects the totals of its own minute.
    """

    def __init__(self, spark: SparkSession, path: str):
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)
        schema = f"minute_start timestamp, station_id bigint, {counts_ddl}"
        super().__init__(spark, path, schema, _merge)

    def count(self, flagged_df: DataFrame, label: str) -> None:
        """Update the totals from a batch of parsed records flagged with ``is_kept``."""
        minute = period_start(unix_seconds("arrived_at"), MINUTE).alias("minute_start")
        is_kept = col("is_kept")
        is_invalid = col("reason").isNotNull()
        flags = (lit(True), is_invalid, is_kept, ~is_invalid & ~is_kept)
        counts = flagged_df.select(
            minute, *(flag.alias(name) for flag, name in zip(flags, _COUNT_FIELDS))
        )
        stations = flagged_df.filter(is_kept).select(minute, "station_id")
        self.upsert(counts.unionByName(stations, allowMissingColumns=True), label)

    def current(self) -> Totals:
        """Return the current overall totals."""
        return Totals(*self._added_up().first())

    def by_minute(self) -> DataFrame:
        """Return the cumulative totals at the end of each minute in which records arrived."""
        minutes = OrderedRows.of(
            materialize(self._added_up("minute_start")), [], ["minute_start"]
        )
        totals = {f"total_{name}": col(name) for name in Totals._fields}
        cumulative_df = minutes.with_running_sum(**totals).rows()
        return cumulative_df.select("minute_start", *totals).toDF(
            "minute_start", *Totals._fields
        )

    def _added_up(self, *keys: str) -> DataFrame:
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_FIELDS)
        return (
            self.read()
            .groupBy(*keys)
            .agg(*sums, F.count("station_id").alias("state_keys"))
        )
