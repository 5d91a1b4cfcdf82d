"""Validate archived readings against the documented ranges and quarantine violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from windrow.functions.epoch import is_valid_nonzero_epoch
from windrow.functions.weather import in_sensor_range
from windrow.operators.skew import lookup_join
from windrow.schemas import READING_SCHEMA, READING_FIELDS
from windrow.sources.tables import read_table
from windrow.stores.table import Table
from windrow.workspace import new_job_folder

# Battery levels reported by sensors, plus "N/A" for feeds, which have no battery.
BATTERY_STATUSES = ("low", "medium", "high", "N/A")

CHECKED_READING_SCHEMA = f"{READING_SCHEMA}, violations string"


def with_violations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the readings with a ``violations`` column of comma-separated failed rule names."""
    station_types = stations.select(
        "station_id", (col("source_kind") == "feed").alias("is_feed")
    )
    rules = {
        "station": col("is_feed").isNotNull(),
        "s_no": col("s_no") >= 1,
        "battery": col("battery_status").isin(*BATTERY_STATUSES),
        "timestamp": is_valid_nonzero_epoch("status_timestamp"),
        "humidity": in_sensor_range("humidity"),
        "temperature": in_sensor_range("temperature") | col("is_feed"),
        "wind": in_sensor_range("wind_speed"),
    }
    violations = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return lookup_join(readings, station_types, ["station_id"], "left").select(
        *READING_FIELDS, concat_ws(",", *violations).alias("violations")
    )


def split_by_range(
    readings: DataFrame, stations: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Overwrite ``clean`` with the valid readings and ``quarantine`` with the invalid ones."""
    validated = with_violations(readings, stations)
    clean.replace(validated.filter(col("violations") == ""))
    quarantine.replace(validated.filter(col("violations") != ""))


def reading_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the range checks on the archive, and return the quarantined readings."""
    job_dir = new_job_folder(spark, "range-checks")
    quarantine = Table(spark, f"{job_dir}/quarantine", CHECKED_READING_SCHEMA)
    split_by_range(
        read_table(spark, data_dir, "archive_readings"),
        read_table(spark, data_dir, "stations"),
        Table(spark, f"{job_dir}/clean", READING_SCHEMA),
        quarantine,
    )
    return quarantine.read()
