"""Estimate each station's clock offset and drift relative to broker time."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
    try_subtract,
    unix_seconds,
)

from windrow.functions.epoch import DAY, HOUR, MINUTE, floor_div
from windrow.kernels.slopes import median_slopes
from windrow.operators.parsing import parse_valid_messages
from windrow.sources.tables import read_table

MAX_LEAD_S = 10 * MINUTE


def fit_clocks(records: DataFrame, max_lead_s: int = MAX_LEAD_S) -> DataFrame:
    """Estimate each station's median clock offset and Theil-Sen drift in seconds per day.

    A message's lead is its event time minus its arrival time. Latency can only reduce the lead, so
    the fit uses the hourly maximum. This caps each station at 24 points a day at any message rate.
    """

    @pandas_udf("double")
    def fit_slope(hours: pd.Series, leads: pd.Series) -> pd.Series:
        return pd.Series(median_slopes(hours.tolist(), leads.tolist()))

    arrival_s = unix_seconds("arrived_at")
    leads = col("leads")
    n_points = col("points")
    middle_pair_sum = leads[floor_div(n_points - 1, 2)] + leads[floor_div(n_points, 2)]
    return (
        parse_valid_messages(records)
        .withColumn("lead", try_subtract("status_timestamp", arrival_s))
        .where(col("lead").between(-max_lead_s, max_lead_s))
        .groupBy("station_id", floor_div(arrival_s, HOUR).alias("hour"))
        .agg(F.max("lead").alias("lead"))
        .groupBy("station_id")
        .agg(
            count("*").alias("points"),
            sort_array(collect_list(struct("hour", "lead"))).alias("series"),
        )
        .where(n_points >= 2)
        .withColumn("leads", sort_array("series.lead"))
        .select(
            "station_id",
            n_points,
            (middle_pair_sum / 2).alias("offset_s"),
            (fit_slope("series.hour", "series.lead") * (DAY // HOUR)).alias(
                "drift_s_per_day"
            ),
        )
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's clock offset and drift from status messages, robust to late arrivals."""
    return fit_clocks(read_table(spark, data_dir, "status_messages"))
