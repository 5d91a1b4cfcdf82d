"""Data profiling for the readings topic: content, latency, partitions and senders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    transform,
    unix_seconds,
    when,
)

from windrow.functions import bitmaps, strict_json
from windrow.functions.columns import let, percent
from windrow.functions.epoch import HOUR, timestamp_to_date, period_start
from windrow.functions.messages import (
    MISSING_FIELDS,
    OUT_OF_RANGE,
    PARSE_ERROR,
    has_standard_layout,
)
from windrow.functions.weather import raises_alert
from windrow.operators.parsing import parse_messages, parse_valid_messages
from windrow.operators.quantiles import cumulative_histogram, percentile
from windrow.operators.readings import filter_timestamped
from windrow.operators.sequenced import OrderedRows
from windrow.schemas import ARRIVAL_ORDER, READING_FIELDS, RECORD_KEY
from windrow.sources.tables import read_table
from windrow.workspace import materialize

HEAVY_HITTER_SHARE = 0.005

# A frequent-items sketch of this size undercounts by less than 0.04 percent of all rows.
_TRACKED_KEYS = 10_000
_SKETCH_ERROR = 0.0004
_SKETCH_SHARDS = 256

_SAMPLE_STANDARD_MESSAGE = (
    '{"station_id":0,"s_no":0,"battery_status":"","status_timestamp":0,'
    '"weather":{"humidity":0,"temperature":0,"wind_speed":0}}'
)


def extract_readings(records: DataFrame) -> DataFrame:
    """Flatten valid records into distinct readings, parsing first to avoid shuffling raw text."""
    return (
        parse_valid_messages(records)
        .select(*RECORD_KEY, "arrived_at", *READING_FIELDS)
        .distinct()
    )


def summarize_hourly_quality(records: DataFrame) -> DataFrame:
    """Count alerts and rejected rows per arrival hour, with rejections broken down by reason."""
    reasons = {
        "parse_errors": PARSE_ERROR,
        "missing_fields": MISSING_FIELDS,
        "out_of_range": OUT_OF_RANGE,
    }
    row_count = count("*")
    alert_count = count_if(raises_alert())
    return (
        parse_messages(records)
        .groupBy(period_start(unix_seconds("arrived_at"), HOUR).alias("hour_start"))
        .agg(
            row_count.alias("messages"),
            *(
                count_if(col("reason") == text).alias(name)
                for name, text in reasons.items()
            ),
            percent(count("reason"), row_count).alias("invalid_pct"),
            alert_count.alias("alerts"),
            percent(alert_count, row_count).alias("alert_pct"),
        )
    )


def profile_arrival_lag(records: DataFrame) -> DataFrame:
    """Compute exact arrival lag percentiles and the out-of-order message count per station."""
    event_time = col("status_timestamp")
    messages = materialize(
        filter_timestamped(parse_valid_messages(records))
        .select("station_id", event_time, *ARRIVAL_ORDER)
        .distinct()
    )
    lags = (
        OrderedRows.of(messages, ["station_id"], ARRIVAL_ORDER)
        .with_max_before(newest=event_time)
        .rows()
        .withColumn("lag", unix_seconds("arrived_at") - event_time)
    )
    out_of_order_count = count_if(event_time < col("newest")).alias("overtaken")
    return (
        cumulative_histogram(lags, ["station_id"], "lag", out_of_order_count)
        .groupBy("station_id")
        .agg(
            F.max("total").alias("messages"),
            percentile("lag", 50).alias("median_lag_s"),
            percentile("lag", 99).alias("p99_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.sum("overtaken").alias("out_of_order"),
        )
    )


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report each partition's redeliveries, offset gaps, hottest key and cross-partition keys."""
    has_key = col("msg_key").isNotNull()
    per_key = (
        records.groupBy("partition_id", "msg_key", bitmaps.word("log_offset"))
        .agg(
            count("*").alias("rows"),
            bitmaps.bits("log_offset").alias("bits"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
        )
        .groupBy("partition_id", "msg_key")
        .agg(
            F.sum("rows").alias("rows"),
            bitmaps.cardinality("bits").alias("records"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        # After aggregation, each key has one row per partition regardless of its record count.
        .withColumn("homes", count("*").over(Window.partitionBy("msg_key")))
    )
    record_count = F.sum("records")
    first_offset = F.min("first")
    last_offset = F.max("last")
    missing_offsets = (
        last_offset.cast("decimal(20,0)") - first_offset + 1 - record_count
    )
    top_key = F.min(when(has_key, struct((-col("records")).alias("rank"), "msg_key")))
    return per_key.groupBy("partition_id").agg(
        record_count.alias("records"),
        (F.sum("rows") - record_count).alias("redelivered"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        missing_offsets.try_cast("bigint").alias("missing_offsets"),
        F.sum(when(has_key, 0).otherwise(col("records"))).alias("keyless"),
        top_key["msg_key"].alias("top_key"),
        coalesce(-top_key["rank"], lit(0)).alias("top_key_records"),
        count_if(has_key & (col("homes") > 1)).alias("split_keys"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile the field names and JSON types used each day, at the root and in ``weather``.

    All messages in the standard layout share a schema, so they are grouped under one sample
    message that is parsed once per date.
    """
    payload = col("msg_value")
    layout = when(has_standard_layout(payload), _SAMPLE_STANDARD_MESSAGE).otherwise(
        payload
    )

    def get_fields(parent: str, obj: Column) -> Column:
        field_info = transform(
            strict_json.members(obj),
            lambda member: struct(
                lit(parent).alias("parent"),
                member["name"].alias("field_name"),
                strict_json.type_of(member["value"]).alias("json_type"),
            ),
        )
        return coalesce(field_info, array())

    def get_all_fields(root: Column) -> Column:
        weather = strict_json.as_object(strict_json.member(root, "weather"))
        return concat(
            get_fields("root", root), let(weather, lambda x: get_fields("weather", x))
        )

    return (
        records.withColumns(
            {"arrival_date": timestamp_to_date("arrived_at"), "layout": layout}
        )
        .groupBy("arrival_date", "layout", "partition_id", bitmaps.word("log_offset"))
        .agg(
            bitmaps.bits("log_offset").alias("bits"),
            F.min("arrived_at").alias("first_seen"),
        )
        .groupBy("arrival_date", "layout")
        .agg(
            bitmaps.cardinality("bits").alias("records"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "*", inline(let(strict_json.leading_object(col("layout")), get_all_fields))
        )
        .groupBy("arrival_date", "parent", "field_name", "json_type")
        .agg(
            F.sum("records").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all keys with at least ``min_share`` of the keyed rows, and possibly some just below.

    One pass builds fixed-size sketches, which are merged in two stages to avoid shuffling by key.
    """
    cutoff = min_share - _SKETCH_ERROR
    if cutoff <= 0:
        raise ValueError(f"The share must exceed the sketch's error of {_SKETCH_ERROR}")
    capacity = lit(_TRACKED_KEYS)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    return (
        records.dropna(subset="msg_key")
        .withColumn("shard", spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(
            call_function("approx_top_k_accumulate", col("msg_key"), capacity).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            inline(
                call_function("approx_top_k_estimate", "sketch", lit(int(1 / cutoff)))
            ),
            "total_rows",
        )
        .toDF("msg_key", "rows_estimate", "total_rows")
        .filter(col("rows_estimate") >= cutoff * col("total_rows"))
    )


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the topic's valid messages into flat, typed readings."""
    return extract_readings(read_table(spark, folder, "status_messages"))


def topic_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic's hourly percentages of invalid and alerting messages."""
    return summarize_hourly_quality(read_table(spark, folder, "status_messages"))


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival lag and out-of-order message counts for each station."""
    return profile_arrival_lag(read_table(spark, folder, "status_messages"))


def partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit partitions for redelivery, offset gaps, skew and split keys that break ordering."""
    return audit_partitions(read_table(spark, folder, "status_messages"))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report observed fields and types to expose schema drift hidden by coercion at ingestion."""
    return profile_fields(read_table(spark, folder, "status_messages"))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the topic's heavy-hitter keys, with approximate counts."""
    return find_heavy_hitters(read_table(spark, folder, "status_messages"))
