"""Rain analysis over the archive: alert volumes, episodes, daily rankings and connected areas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from windrow.functions.columns import percent
from windrow.functions.epoch import MINUTE, period_start
from windrow.functions.weather import is_rain
from windrow.operators.readings import filter_timestamped, distinct_readings
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import lookup_join
from windrow.operators.spatial import (
    NEIGHBOUR_RADIUS_KM,
    get_station_locations,
    with_area,
)
from windrow.sources.tables import read_table
from windrow.stores.archive import reading_date

EPISODE_GAP_S = MINUTE
MAX_THRESHOLD = 100


def sweep_thresholds(archive: DataFrame) -> DataFrame:
    """Count the alerts and alerting stations for each humidity threshold from 0 to 100.

    A reading alerts at every threshold below its humidity, and a station at every one below its
    peak. Both are counted per humidity level, and thresholds are evaluated on that small histogram.
    """
    level = least(greatest("humidity", lit(0)), lit(MAX_THRESHOLD + 1))
    is_peak = col("level") == F.max("level").over(Window.partitionBy("station_id"))
    histogram = (
        distinct_readings(archive)
        .groupBy("station_id", level.alias("level"))
        .count()
        .withColumn("is_peak", is_peak)
        .groupBy("level")
        .agg(F.sum("count").alias("readings"), count_if("is_peak").alias("peaks"))
        .agg(
            collect_list(struct("*")).alias("levels"), F.sum("readings").alias("total")
        )
    )

    def sum_above_threshold(field: str) -> Column:
        bins_above = F.filter("levels", lambda entry: entry["level"] > col("threshold"))
        return aggregate(
            bins_above, lit(0).cast("bigint"), lambda acc, x: acc + x[field]
        )

    thresholds = explode(sequence(lit(0), lit(MAX_THRESHOLD)))
    return histogram.withColumn("threshold", thresholds).select(
        "threshold",
        sum_above_threshold("readings").alias("alerts"),
        sum_above_threshold("peaks").alias("station_count"),
        percent(sum_above_threshold("readings"), "total").alias("alert_pct"),
    )


def find_rain_episodes(archive: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Sessionize rain readings per station. A dry second or gap over ``gap_s`` ends an episode."""
    readings = filter_timestamped(archive)
    timestamp = col("status_timestamp")
    per_second = readings.groupBy("station_id", timestamp).agg(
        F.max("humidity").alias("humidity")
    )
    follows_rain = is_rain("previous.humidity") & (
        timestamp - col("previous.status_timestamp") <= gap_s
    )
    return (
        OrderedRows.of(
            per_second, ["station_id"], ["status_timestamp"], spread_like=readings
        )
        .with_previous("status_timestamp", "humidity")
        .with_run_no(continues=follows_rain)
        .rows()
        .filter(is_rain())
        .groupBy("station_id", "run_no")
        .agg(
            F.min(timestamp).alias("start_timestamp"),
            F.max(timestamp).alias("end_timestamp"),
            count("*").alias("wet_seconds"),
            F.max("humidity").alias("peak_humidity"),
        )
        .drop("run_no")
    )


def rank_stations_by_daily_rain(
    archive: DataFrame, top_n: int = 10, min_readings: int = 30
) -> DataFrame:
    """Return the top stations per date by percentage of rain readings.

    Spark also applies the rank limit before the shuffle, so each map task sends at most
    ``top_n`` stations per date.
    """
    rank_window = Window.partitionBy("reading_date").orderBy(
        desc("rain_pct"), desc("rain_readings"), "station_id"
    )
    return (
        distinct_readings(filter_timestamped(archive))
        .groupBy(reading_date(), "station_id")
        .agg(count("*").alias("readings"), count_if(is_rain()).alias("rain_readings"))
        .filter((col("readings") >= min_readings) & (col("rain_readings") > 0))
        .withColumn("rain_pct", percent("rain_readings", "readings"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "reading_date",
            "place",
            "station_id",
            "readings",
            "rain_readings",
            "rain_pct",
        )
    )


def cluster_rain_areas(
    archive: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group neighbouring stations reporting rain into connected components (cells) per minute."""
    rainy_stations = (
        distinct_readings(filter_timestamped(archive))
        .groupBy(
            period_start("status_timestamp", MINUTE).alias("minute_start"), "station_id"
        )
        .agg(avg("humidity").alias("humidity"))
        .filter(is_rain())
        .drop("humidity")
    )
    points = lookup_join(
        rainy_stations, get_station_locations(stations), ["station_id"]
    )
    cell_members = with_area(points, ["minute_start"], radius_km)
    cell_key = ["minute_start", "area"]
    cells = cell_members.groupBy(*cell_key).agg(
        F.min("station_id").alias("cell_id"), count("*").alias("cell_size")
    )
    return lookup_join(cell_members, cells, cell_key).select(
        "minute_start", "station_id", "cell_id", "cell_size"
    )


def rain_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts each possible humidity threshold would have raised over the archive."""
    return sweep_thresholds(read_table(spark, folder, "archive_readings"))


def rain_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group rain detections into episodes with start time, end time and peak humidity."""
    return find_rain_episodes(read_table(spark, folder, "archive_readings"))


def rainiest_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten stations with the highest percentage of rain readings on each day."""
    return rank_stations_by_daily_rain(read_table(spark, folder, "archive_readings"))


def rain_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations reporting rain at the same time into connected areas."""
    archive = read_table(spark, folder, "archive_readings")
    return cluster_rain_areas(archive, read_table(spark, folder, "stations"))
