"""Pre-aggregated summary tables that serve long-range charts without scanning raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from windrow.functions.epoch import DAY, HOUR, MINUTE, floor_to, period_start
from windrow.functions.weather import is_rain
from windrow.operators.readings import filter_timestamped, distinct_readings
from windrow.schemas import MEASURES, SEQUENCE_KEY, READING_KEY
from windrow.sources.tables import read_table
from windrow.stores.table import Table
from windrow.workspace import new_job_folder

# 2^14 registers give a standard error of 0.8 percent in about 8 KB.
_SKETCH_PRECISION = 14


def _explode_periods(epoch_col: str, grain_seconds: dict[str, int | None]) -> Column:
    """Explode epoch seconds into ``grain`` and ``period_start`` rows. None means all time."""
    starts = {
        grain: (
            period_start(epoch_col, seconds) if seconds else lit(None).cast("timestamp")
        )
        for grain, seconds in grain_seconds.items()
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))


def downsample(archive: DataFrame) -> DataFrame:
    """Aggregate each station's readings by minute, hour and day.

    Only the minute grain is computed from raw readings. Coarser grains roll up the per-minute
    sums, so their means remain weighted by reading count.
    """
    minute_aggregates = (
        distinct_readings(filter_timestamped(archive))
        .groupBy("station_id", floor_to("status_timestamp", MINUTE).alias("minute"))
        .agg(
            count("*").alias("readings"),
            count_if(is_rain()).alias("rain_readings"),
            *(F.sum(name).alias(f"sum_{name}") for name in MEASURES),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    reading_count = F.sum("readings")
    return (
        minute_aggregates.select(
            "*",
            _explode_periods("minute", {"minute": MINUTE, "hour": HOUR, "day": DAY}),
        )
        .groupBy("grain", "station_id", "period_start")
        .agg(
            reading_count.alias("readings"),
            F.sum("rain_readings").alias("rain_readings"),
            *(
                (F.sum(f"sum_{name}") / reading_count).alias(f"mean_{name}")
                for name in MEASURES
            ),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
    )


def hourly_sketches(documents: DataFrame) -> DataFrame:
    """Compute hourly document counts and HyperLogLog sketches of stations and readings."""
    return (
        filter_timestamped(documents)
        .dropna(subset=SEQUENCE_KEY)
        .groupBy(floor_to("status_timestamp", HOUR).alias("hour"))
        .agg(
            count("*").alias("documents"),
            hll_sketch_agg("station_id", _SKETCH_PRECISION).alias("stations"),
            hll_sketch_agg(xxhash64(*READING_KEY), _SKETCH_PRECISION).alias("readings"),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct stations and readings from hourly sketches."""
    return (
        sketches.select(
            "*", _explode_periods("hour", {"hour": HOUR, "day": DAY, "all": None})
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("documents").alias("documents"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("readings_estimate"),
        )
    )


def store_summary(summary: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the summary, and read it back."""
    table = Table(summary.sparkSession, path, summary.schema)
    table.replace(summary)
    return table.read()


def weather_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the archive's minute, hour and day summaries."""
    summaries = downsample(read_table(spark, folder, "archive_readings"))
    # Sort so that chart queries filtering on grain and time can skip most of each file.
    ordered = summaries.sortWithinPartitions("grain", "period_start")
    return store_summary(ordered, new_job_folder(spark, "rollup"))


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly sketches of the index, and estimate distinct counts from the stored sketches."""
    sketches = hourly_sketches(read_table(spark, folder, "index_documents"))
    return estimate_activity(store_summary(sketches, new_job_folder(spark, "sketches")))
