"""Per-station weather time series: rolling aggregates, interpolation, percentiles and bias."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    when,
)

from windrow.functions.epoch import MINUTE, floor_div
from windrow.operators.asof import asof_join
from windrow.operators.quantiles import cumulative_histogram, median
from windrow.operators.readings import (
    filter_timestamped,
    distinct_readings,
    filter_numbered,
    order_by_station,
)
from windrow.operators.skew import lookup_join
from windrow.operators.spatial import get_station_locations, find_nearest_feed
from windrow.schemas import MEASURES
from windrow.sources.tables import read_table

PERCENTILES = (5, 50, 95, 99)

# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def compute_rolling_weather(
    archive_df: DataFrame, window_s: int = 5 * MINUTE
) -> DataFrame:
    """Compute means and max wind speed over the trailing ``window_s`` seconds at each timestamp.

    Time is bucketed into blocks of the window length, so each window is a prefix of the current
    block plus a suffix of the previous one. Both are running aggregates whose cost is independent
    of the window length, whereas a sliding frame is recomputed for every row. Each window
    partition holds at most two blocks.
    """
    agg_funcs = {
        "n": F.sum,
        "humidity": F.sum,
        "temperature": F.sum,
        "wind_speed": F.max,
    }
    is_current = col("shift") == 0
    block_window = Window.partitionBy("station_id", "block")
    prefix = block_window.orderBy("phase").rangeBetween(Window.unboundedPreceding, 0)
    suffix = block_window.orderBy(desc("phase")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def rolling_agg(name: str) -> Column:
        func = agg_funcs[name]
        curr = func(when(is_current, col(name))).over(prefix)
        prev = func(when(~is_current, col(name))).over(suffix)
        return greatest(curr, prev) if func is F.max else curr + coalesce(prev, lit(0))

    return (
        distinct_readings(filter_timestamped(archive_df))
        .withColumn("n", lit(1))
        .groupBy("station_id", "status_timestamp")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumn("shift", explode(lit([0, 1])))
        .withColumn("block", floor_div("status_timestamp", window_s) + col("shift"))
        .withColumn("phase", pmod("status_timestamp", lit(window_s)))
        .withColumns({name: rolling_agg(name) for name in agg_funcs})
        .filter(is_current)
        .select(
            "station_id",
            "status_timestamp",
            col("n").alias("readings"),
            (col("humidity") / col("n")).alias("mean_humidity"),
            (col("temperature") / col("n")).alias("mean_temperature"),
            col("wind_speed").alias("max_wind_speed"),
        )
    )


def interpolate_gaps(
    archive_df: DataFrame, max_missing: int = 5, max_gap_s: int = MINUTE
) -> DataFrame:
    """Linearly interpolate the readings missing from short gaps in each station's sequence."""

    def delta(name: str) -> Column:
        return col(name).cast("bigint") - col(f"previous.{name}")

    step, steps = col("step"), delta("s_no")
    prev_timestamp = col("previous.status_timestamp")
    elapsed = call_function("div", delta("status_timestamp") * step, steps)
    order_cols = ["status_timestamp", "s_no", *MEASURES]
    return (
        order_by_station(filter_numbered(filter_timestamped(archive_df)), order_cols)
        .with_previous(*order_cols)
        .rows()
        .filter(
            steps.between(2, max_missing + 1) & (delta("status_timestamp") <= max_gap_s)
        )
        .withColumn("step", explode(sequence(lit(1), steps - 1)))
        .select(
            "station_id",
            prev_timestamp.alias("after_timestamp"),
            (col("previous.s_no") + step).alias("s_no"),
            (prev_timestamp + elapsed).alias("status_timestamp"),
            *(
                F.round(col(f"previous.{name}") + delta(name) * step / steps, 4).alias(
                    name
                )
                for name in MEASURES
            ),
        )
    )


def estimate_weather_percentiles(
    archive_df: DataFrame, pcts: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each station's measures using mergeable sketches."""
    quantiles = [pct / 100 for pct in pcts]
    return (
        archive_df.groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            *(
                percentile_approx(name, quantiles, _RANK_ACCURACY).alias(name)
                for name in MEASURES
            ),
        )
        .unpivot(["station_id", "readings"], list(MEASURES), "measure", "estimates")
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", lit(list(pcts))[col("place")])
        .select("station_id", "measure", "pct", "readings", "estimate")
    )


def compute_feed_biases(
    archive_df: DataFrame, stations_df: DataFrame, max_age_s: int = MINUTE
) -> DataFrame:
    """Compute each sensor's median bias (sensor minus nearest feed) using an as-of join."""
    nearest_df = find_nearest_feed(
        get_station_locations(stations_df, "sensor"), stations_df
    )
    readings_df = filter_timestamped(archive_df)
    event_time = col("status_timestamp")
    sensor_df = lookup_join(
        distinct_readings(readings_df),
        nearest_df.select("station_id", "feed_id"),
        ["station_id"],
    ).select("station_id", "feed_id", event_time, "humidity", "temperature")
    feed_df = lookup_join(
        readings_df.withColumnRenamed("station_id", "feed_id"),
        nearest_df.select("feed_id").distinct(),
        ["feed_id"],
        "left_semi",
    ).select("feed_id", event_time, "s_no", "humidity", "temperature")

    humidity_diff = col("humidity").cast("bigint") - col("match.humidity")
    fahrenheit, celsius = (
        col(c).cast("bigint") for c in ("temperature", "match.temperature")
    )
    # Use ninths of a degree Celsius so that differences are integers and compare exactly.
    temp_diff = 5 * (fahrenheit - 32) - 9 * celsius
    diffs_df = (
        asof_join(sensor_df, feed_df, ["feed_id"], event_time, event_time, max_age_s)
        .filter(col("match").isNotNull())
        .unpivot(
            "station_id",
            [humidity_diff.alias("points"), temp_diff.alias("ninths")],
            "unit",
            "excess",
        )
    )
    medians_df = (
        cumulative_histogram(diffs_df, ["station_id", "unit"], "excess")
        .groupBy("station_id")
        .agg(
            F.max("total").alias("pairs"),
            *(
                median(when(col("unit") == unit, col("excess"))).alias(unit)
                for unit in ("points", "ninths")
            ),
        )
    )
    return nearest_df.join(medians_df, "station_id").select(
        *nearest_df.columns,
        "pairs",
        F.round("points", 4).alias("humidity_bias"),
        F.round(col("ninths") / 9, 4).alias("temperature_bias_c"),
    )


def rolling_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's trailing five-minute means and max wind speed."""
    return compute_rolling_weather(read_table(spark, folder, "archive_readings"))


def dropped_reading_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return interpolated readings for short sequence gaps."""
    return interpolate_gaps(read_table(spark, folder, "archive_readings"))


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate humidity, temperature and wind speed percentiles per station."""
    return estimate_weather_percentiles(read_table(spark, folder, "archive_readings"))


def sensor_feed_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's bias relative to the nearest weather-service feed."""
    archive_df = read_table(spark, folder, "archive_readings")
    return compute_feed_biases(archive_df, read_table(spark, folder, "stations"))
