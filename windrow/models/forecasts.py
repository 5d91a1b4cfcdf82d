"""Short-term forecasts: rain in the next minute, and the loss of the next message."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    pmod,
    struct,
    tanh,
    timestamp_seconds,
    when,
)

from windrow.functions.epoch import HOUR, MINUTE, floor_div, floor_to
from windrow.functions.weather import RAIN_HUMIDITY, in_sensor_range, is_rain
from windrow.models.training import TRAINING_END, fit_probability
from windrow.operators.readings import (
    filter_timestamped,
    distinct_readings,
    filter_numbered,
)
from windrow.operators.skew import lookup_join
from windrow.schemas import SEQUENCE_KEY, READING_KEY
from windrow.sources.tables import read_table
from windrow.workspace import materialize

SUCCESSOR_WAIT_S = MINUTE

# Time constant of the exponential decay that weights readings in a minute's closing humidity.
_CLOSING_DECAY_S = 2.5
# Humidity features saturate beyond this many points from the rain threshold.
_HUMIDITY_SCALE = 30
# Pseudo-count used to shrink each station's loss rate toward the fleet-wide rate.
_PRIOR_EXAMPLES = 50


def forecast_rain(archive: DataFrame, training_end: int = TRAINING_END) -> DataFrame:
    """Predict next-minute rain probability per station and minute, from ``training_end`` onward.

    The features are the distances of three humidity values from the rain threshold: the previous
    minute's mean, the current minute's mean, and its closing value.
    """
    age = MINUTE - pmod("status_timestamp", lit(MINUTE))
    weight = when(in_sensor_range("humidity"), exp(-age / _CLOSING_DECAY_S))
    closing_humidity = F.sum(weight * col("humidity")) / F.sum(weight)
    minute_stats = materialize(
        distinct_readings(filter_timestamped(archive))
        .groupBy("station_id", floor_to("status_timestamp", MINUTE).alias("minute"))
        .agg(
            avg("humidity").alias("mean"),
            coalesce(closing_humidity, avg("humidity")).alias("last"),
        )
    )
    minute = col("minute")
    join_keys = ["station_id", "minute"]
    labels = minute_stats.select("station_id", minute - MINUTE, is_rain("mean"))
    lagged_means = minute_stats.select("station_id", minute + MINUTE, "mean")
    examples = minute_stats.join(labels.toDF(*join_keys, "rain_next"), join_keys).join(
        lagged_means.toDF(*join_keys, "before"), join_keys, "left"
    )
    humidities = (coalesce("before", "mean"), col("mean"), col("last"))
    features = [
        5 * tanh((humidity - RAIN_HUMIDITY) / _HUMIDITY_SCALE)
        for humidity in humidities
    ]
    training = examples.filter(minute + 2 * MINUTE <= training_end)
    return examples.filter(minute >= training_end).select(
        "station_id",
        timestamp_seconds(minute).alias("minute_start"),
        "rain_next",
        fit_probability(training, features, "rain_next").alias("probability"),
    )


def label_losses(archive: DataFrame) -> DataFrame:
    """Label each distinct reading with battery flags and whether the next message was lost.

    Each reading is also emitted as a successor row for the previous sequence number. Readings and
    successors are matched in a window partitioned by sequence key and hour, so each partition
    holds at most a few rows per second of that hour.
    """
    status = col("battery_status")
    event_time = col("status_timestamp")
    hour = floor_div(event_time, HOUR)
    lookback_hour = floor_div(event_time - SUCCESSOR_WAIT_S, HOUR)

    def build_role(is_successor: bool, hour_bucket: Column) -> Column:
        sequence_number = col("s_no") - int(is_successor)
        return struct(
            lit(is_successor).alias("is_successor"),
            sequence_number.alias("s_no"),
            hour_bucket.alias("hour"),
        )

    roles = array(
        build_role(False, hour), build_role(True, hour), build_role(True, lookback_hour)
    )
    sequence_window = Window.partitionBy(*SEQUENCE_KEY, "hour").orderBy(event_time)
    successor_window = sequence_window.rangeBetween(0, SUCCESSOR_WAIT_S)
    return (
        filter_numbered(filter_timestamped(archive))
        .groupBy(*READING_KEY)
        .agg(
            F.max(status == "low").alias("is_low"),
            F.max(status == "high").alias("is_high"),
        )
        .withColumn(
            "roles", F.slice(roles, 1, when(hour == lookback_hour, 2).otherwise(3))
        )
        .select("station_id", event_time, "is_low", "is_high", inline("roles"))
        .withColumn("next_lost", ~F.max("is_successor").over(successor_window))
        .filter(~col("is_successor"))
        .drop("is_successor", "hour")
    )


def forecast_losses(archive: DataFrame, training_end: int = TRAINING_END) -> DataFrame:
    """Predict next-message loss probability for each reading, from ``training_end`` onward.

    The features are the reading's battery status and its station's training-period loss rate.
    """
    examples = materialize(label_losses(archive))
    event_time = col("status_timestamp")
    is_training = event_time + SUCCESSOR_WAIT_S < training_end
    station_counts = materialize(
        examples.filter(is_training)
        .groupBy("station_id")
        .agg(count_if("next_lost").alias("lost"), count("*").alias("sent"))
    )
    total_lost, total_sent = (
        station_counts.agg(F.sum("lost"), F.sum("sent")).fillna(0).first()
    )
    fleet_rate = (total_lost + 1) / (total_sent + 2)
    loss_rate = (col("lost") + _PRIOR_EXAMPLES * fleet_rate) / (
        col("sent") + _PRIOR_EXAMPLES
    )
    features = [col("is_low"), col("is_high"), log(loss_rate / (1 - loss_rate))]
    enriched = lookup_join(examples, station_counts, ["station_id"], "left").fillna(
        0, ["lost", "sent"]
    )
    probability = fit_probability(enriched.filter(is_training), features, "next_lost")
    return enriched.filter(event_time >= training_end).select(
        "station_id", event_time, "s_no", "next_lost", probability.alias("probability")
    )


def rain_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that predicts rain at each station in the next minute."""
    return forecast_rain(read_table(spark, data_dir, "archive_readings"))


def message_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that predicts the loss of each station's next message."""
    return forecast_losses(read_table(spark, data_dir, "archive_readings"))
