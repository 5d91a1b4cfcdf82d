"""Fleet health: liveness, station ID collisions, stuck values, batteries and feed failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from windrow.functions import bitmaps
from windrow.functions.columns import all_not_null, percent
from windrow.functions.epoch import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_to_date,
    floor_div,
)
from windrow.functions.feeds import HTTP_OK, reported_weather
from windrow.functions.messages import station_key
from windrow.functions.weather import is_rain
from windrow.operators.parsing import with_struct_fields
from windrow.operators.readings import (
    filter_timestamped,
    distinct_readings,
    build_sequence_bitmaps,
    filter_numbered,
    get_station_ids,
    order_by_station,
)
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import estimate_task_count
from windrow.schemas import MEASURES
from windrow.sources.tables import read_table
from windrow.stores.archive import reading_date
from windrow.workspace import materialize

SILENT_AFTER_S = 12 * HOUR
STUCK_AFTER_READINGS = 20

# Expected percentages for a healthy sensor, and the tolerance in percentage points.
EXPECTED_BATTERY_PCT = {"low": 30, "medium": 40, "high": 30}
EXPECTED_RAIN_PCT = 30
EXPECTED_DROP_PCT = 10
TOLERANCE_POINTS = 5


def classify_sender_liveness(
    stations: DataFrame, records: DataFrame, silent_after_s: int = SILENT_AFTER_S
) -> DataFrame:
    """Classify each configured or observed sender as live, silent or never seen.

    Idle time is measured up to the topic's last arrival, so it is independent of wall-clock time.
    """
    last_arrivals = materialize(
        records.groupBy(col("msg_key").alias("station_key")).agg(
            F.max("arrived_at").alias("last_arrival")
        )
    )
    as_of = last_arrivals.agg(F.max("last_arrival")).scalar()
    idle_s = floor_div(
        unix_micros(as_of) - unix_micros("last_arrival"), MICROS_PER_SECOND
    )
    liveness = (
        when(col("quiet_s").isNull(), "never")
        .when(col("quiet_s") > silent_after_s, "silent")
        .otherwise("live")
    )
    return (
        stations.select("station_id", station_key().alias("station_key"))
        .join(last_arrivals.dropna(subset="station_key"), "station_key", "full")
        .select(
            "station_key",
            col("station_id").isNotNull().alias("is_listed"),
            "last_arrival",
            idle_s.alias("quiet_s"),
        )
        .withColumn("presence", liveness)
    )


def find_id_collisions(archive: DataFrame) -> DataFrame:
    """Per station and date, count seconds with sequence numbers too far apart for one device.

    Station and second are nearly unique per reading, so map-side aggregation would hold a whole
    input split in memory. Readings are first repartitioned into tasks of bounded size. Including
    the bitmap word in the partition key also mitigates skew from a stuck clock.
    """
    group_cols = ["station_id", "status_timestamp"]
    n_tasks = estimate_task_count(archive)
    return (
        filter_numbered(filter_timestamped(archive))
        .repartition(n_tasks, *group_cols, bitmaps.word("s_no"))
        .withColumn("word", bitmaps.word("s_no"))
        .groupBy(*group_cols, "word")
        .agg(
            F.min("s_no").alias("least"),
            (F.max("s_no") - F.min("s_no")).alias("width"),
            bit_count(bitmaps.bits("s_no")).alias("numbers"),
        )
        .repartition(n_tasks, *group_cols)
        .groupBy(*group_cols)
        .agg(
            (F.max(col("least") + col("width")) - F.min("least")).alias("spread"),
            F.sum("numbers").alias("numbers"),
        )
        .filter(col("spread") > 1)
        .groupBy("station_id", reading_date())
        .agg(
            F.count("*").alias("clash_seconds"),
            F.min("status_timestamp").alias("first_timestamp"),
            F.max("status_timestamp").alias("last_timestamp"),
            F.max("numbers").alias("max_numbers"),
        )
    )


def find_stuck_runs(
    archive: DataFrame, min_readings: int = STUCK_AFTER_READINGS
) -> DataFrame:
    """Find runs of at least ``min_readings`` readings with all three measures unchanged."""
    unchanged = col("previous") == struct(*MEASURES)
    order_cols = ["status_timestamp", "s_no", *MEASURES, "battery_status"]
    return (
        order_by_station(filter_timestamped(archive), order_cols)
        .with_previous(*MEASURES)
        .with_run_no(continues=unchanged)
        .rows()
        .groupBy("station_id", "run_no")
        .agg(
            F.min("status_timestamp").alias("first_timestamp"),
            F.min(when(~unchanged.eqNullSafe(True), col("s_no"))).alias("first_s_no"),
            *(F.min(name).alias(name) for name in MEASURES),
            F.max("status_timestamp").alias("last_timestamp"),
            F.count("*").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("run_no")
    )


def build_battery_history(archive: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 battery history; the current version is open-ended."""
    status = col("battery_status")
    prev_status = col("previous.battery_status")
    ends_version = col("following.battery_status") != status
    order_cols = ["status_timestamp", "s_no", "battery_status", *MEASURES]
    return (
        order_by_station(filter_timestamped(archive), order_cols)
        .with_previous("battery_status")
        .with_run_no(continues=status == prev_status)
        .with_following("battery_status", "status_timestamp")
        .rows()
        .groupBy("station_id", col("run_no").alias("version_no"), status)
        .agg(
            F.min(when(prev_status != status, prev_status)).alias("previous_status"),
            F.min("status_timestamp").alias("valid_from"),
            F.min(when(ends_version, col("following.status_timestamp"))).alias(
                "valid_to"
            ),
            F.count("*").alias("readings"),
        )
    )


def run_acceptance_checks(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Check each sensor's battery distribution, rain rate and drop rate against expected values."""
    check_specs = {
        f"battery_{level}": (col("battery_status") == level, expected_pct)
        for level, expected_pct in EXPECTED_BATTERY_PCT.items()
    } | {"rain": (is_rain(), EXPECTED_RAIN_PCT)}
    bitmap_words = build_sequence_bitmaps(
        distinct_readings(archive),
        F.count("*").alias("readings"),
        *(
            count_if(condition).alias(name)
            for name, (condition, _) in check_specs.items()
        ),
    )
    sensor_stats = (
        bitmap_words.groupBy("station_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", *check_specs)),
            (F.max("greatest").cast("decimal(20,0)") - F.min("least") + 1).alias(
                "span"
            ),
            bitmaps.cardinality("bits").alias("numbers"),
        )
        .join(get_station_ids(stations, "sensor"), "station_id", "left_semi")
    )
    total, span = col("readings"), col("span")
    checks = [
        _check_share(name, col(name), total, pct)
        for name, (_, pct) in check_specs.items()
    ]
    checks.append(_check_share("drop", span - col("numbers"), span, EXPECTED_DROP_PCT))
    return sensor_stats.select("station_id", "readings", inline(array(*checks))).select(
        "station_id", "check_name", "readings", "observed_pct", "expected_pct", "passed"
    )


def _check_share(name: str, count: Column, total: Column, expected_pct: int) -> Column:
    """Check a percentage using integer arithmetic, so a value at the tolerance limit passes."""
    return struct(
        lit(name).alias("check_name"),
        percent(count, total).alias("observed_pct"),
        lit(expected_pct).alias("expected_pct"),
        (F.abs(100 * count - expected_pct * total) <= TOLERANCE_POINTS * total).alias(
            "passed"
        ),
    )


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Return poll counts by outcome and the longest run of failures per feed and date."""
    outcome = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != HTTP_OK, "http_errors")
        .when(all_not_null(["humidity", "temperature_c", "wind_speed"]), "good")
        .otherwise("bad_bodies")
    )
    outcomes = ("good", "no_answer", "http_errors", "bad_bodies")
    group_cols = ["station_id", "poll_date"]
    order_cols = ["polled_at", "poll_id"]
    polls = materialize(
        with_struct_fields(responses, reported_weather())
        .withColumn("poll_date", timestamp_to_date("polled_at"))
        .select(*group_cols, *order_cols, outcome.alias("outcome"))
    )
    # Consecutive failures share the same running count of successful polls.
    return (
        OrderedRows.of(polls, group_cols, order_cols)
        .with_running_sum(streak=(col("outcome") == "good").cast("int"))
        .rows()
        .groupBy(*group_cols, "streak")
        .agg(
            F.count("*").alias("polls"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("polls", *outcomes)),
            F.max(col("polls") - col("good")).alias("longest_failure_run"),
        )
    )


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Report live, silent and never-seen stations, and flag unregistered senders."""
    stations = read_table(spark, folder, "stations")
    return classify_sender_liveness(
        stations, read_table(spark, folder, "status_messages")
    )


def shared_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find station IDs used by multiple devices at the same time."""
    return find_id_collisions(read_table(spark, folder, "archive_readings"))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported identical measurements."""
    return find_stuck_runs(read_table(spark, folder, "archive_readings"))


def battery_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's battery status history, with validity intervals."""
    return build_battery_history(read_table(spark, folder, "archive_readings"))


def station_acceptance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check every sensor against the expected battery status, rain and drop percentages."""
    archive = read_table(spark, folder, "archive_readings")
    return run_acceptance_checks(archive, read_table(spark, folder, "stations"))


def feed_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize weather service poll failures per feed and day."""
    return summarize_poll_health(read_table(spark, folder, "feed_responses"))
