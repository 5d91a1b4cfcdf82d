"""Per-station baseline mean and standard deviation, using iterative sigma clipping."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pandas_udf, sort_array, struct

from windrow import settings
from windrow.kernels.clipping import (
    ClippingStats,
    clip_histogram,
    compute_clipping_stats,
)
from windrow.operators.readings import distinct_readings
from windrow.operators.skew import lookup_join
from windrow.schemas import MEASURES
from windrow.sources.tables import read_table
from windrow.workspace import materialize, scratch_tables

_SERIES_KEY = ["station_id", "measure"]
_STATS_SCHEMA = (
    "kept bigint, mean_value double, std_value double, low bigint, high bigint"
)


def compute_clipped_baselines(archive: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation per station and measure after three-sigma clipping.

    Readings are aggregated into histograms, which typically have a few hundred bins and are
    clipped to convergence in one task. Oversized histograms are clipped in distributed passes.
    """
    bins = materialize(
        distinct_readings(archive)
        .unpivot("station_id", list(MEASURES), "measure", "value")
        .groupBy(*_SERIES_KEY, "value")
        .count()
    )
    sizes = bins.groupBy(*_SERIES_KEY).agg(
        F.count("*").alias("bins"), F.sum("count").alias("all")
    )
    oversized = sizes.where(col("bins") > settings.GROUP_MAX_VALUES.of(bins)).drop(
        "bins"
    )
    if oversized.isEmpty():
        stats = _clip_in_task(bins)
    else:
        stats = _clip_in_task(
            lookup_join(bins, oversized, _SERIES_KEY, "left_anti")
        ).unionByName(_clip_in_passes(lookup_join(bins, oversized, _SERIES_KEY)))
    return stats.select(
        *_SERIES_KEY,
        "spread.kept",
        (col("all") - col("spread.kept")).alias("removed"),
        "spread.mean_value",
        "spread.std_value",
    )


def _clip_in_task(bins: DataFrame) -> DataFrame:
    @pandas_udf(_STATS_SCHEMA)
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        histograms = (zip(v.tolist(), c.tolist()) for v, c in zip(values, counts))
        return pd.DataFrame(
            map(clip_histogram, histograms), columns=ClippingStats._fields
        )

    histogram = sort_array(collect_list(struct("value", "count")))
    return (
        bins.groupBy(*_SERIES_KEY)
        .agg(histogram.alias("bins"), F.sum("count").alias("all"))
        .select(*_SERIES_KEY, "all", clip("bins.value", "bins.count").alias("spread"))
    )


def _clip_in_passes(bins: DataFrame) -> DataFrame:
    @pandas_udf(_STATS_SCHEMA)
    def compute_stats(
        count: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        stats = (
            compute_clipping_stats(*map(int, moments))
            for moments in zip(count, total, sum_squares)
        )
        return pd.DataFrame(stats, columns=ClippingStats._fields)

    value = col("value")
    weight = col("count").cast("decimal(16,0)")
    moments = (F.sum(weight), F.sum(weight * value), F.sum(weight * value * value))
    low = col("spread.low")
    high = col("spread.high")
    has_converged = (col("least") >= low) & (col("greatest") <= high)
    converged = []
    with scratch_tables(bins.sparkSession) as save:
        while True:
            series_stats = materialize(
                bins.groupBy(*_SERIES_KEY, "all").agg(
                    compute_stats(*moments).alias("spread"),
                    F.min(value).alias("least"),
                    F.max(value).alias("greatest"),
                )
            )
            converged.append(
                series_stats.where(has_converged).select(*_SERIES_KEY, "all", "spread")
            )
            unconverged = series_stats.where(~has_converged).select(
                *_SERIES_KEY, "spread"
            )
            if unconverged.isEmpty():
                return reduce(DataFrame.unionByName, converged)
            inliers = lookup_join(bins, unconverged, _SERIES_KEY).where(
                value.between(low, high)
            )
            bins = save(inliers.drop("spread"))


def station_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline statistics for humidity, temperature and wind."""
    return compute_clipped_baselines(read_table(spark, data_dir, "archive_readings"))
