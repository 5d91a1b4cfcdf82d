"""Message loss metrics derived from missing sequence numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from windrow.functions import bitmaps, strict_json
from windrow.functions.columns import let, percent
from windrow.functions.weather import attempts, drop_rate
from windrow.operators.dedup import count_deduplicated
from windrow.operators.parsing import parse_valid_messages, with_struct_fields
from windrow.operators.readings import (
    filter_timestamped,
    build_sequence_bitmaps,
    filter_numbered,
    order_by_station,
)
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import lookup_join
from windrow.schemas import SEQUENCE_KEY
from windrow.sources.tables import read_table
from windrow.workspace import materialize


def _drop_rate_aggregates() -> list[Column]:
    return drop_rate(attempts(F.min("s_no"), F.max("s_no")), count("*"))


def compute_accepted_drop_rates(records: DataFrame) -> DataFrame:
    """Compute each station's drop rate over the valid, deduplicated topic records."""
    rates = drop_rate(attempts(F.min("s_no"), F.max("s_no")), F.sum("n_kept"))
    return (
        count_deduplicated(parse_valid_messages(records))
        .groupBy("station_id")
        .agg(*rates)
    )


def compute_station_drop_rates(readings: DataFrame) -> DataFrame:
    """Compute each station's drop rate from both row counts and distinct sequence numbers."""
    attempted = attempts(F.min("least"), F.max("greatest"))
    distinct_count = bitmaps.cardinality("bits")
    return (
        build_sequence_bitmaps(readings, count("*").alias("rows"))
        .groupBy("station_id")
        .agg(
            *drop_rate(attempted, F.sum("rows")),
            distinct_count.alias("distinct_received"),
            percent(attempted - distinct_count, attempted).alias(
                "distinct_drop_rate_pct"
            ),
        )
    )


def compute_run_drop_rates(readings: DataFrame) -> DataFrame:
    """Compute the drop rate per station and run of strictly increasing sequence numbers."""
    return (
        order_by_station(
            filter_numbered(filter_timestamped(readings)), ["status_timestamp", "s_no"]
        )
        .with_previous("s_no")
        .with_run_no(continues=col("s_no") > col("previous.s_no"))
        .rows()
        .groupBy("station_id", "run_no")
        .agg(
            F.min("status_timestamp").alias("first_timestamp"),
            F.max("status_timestamp").alias("last_timestamp"),
            *_drop_rate_aggregates(),
        )
    )


def find_sequence_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per gap between a station's received sequence numbers."""
    received = col("present")

    def get_preceding_gap(s_no: Column, index: Column) -> Column:
        prev_s_no = coalesce(get(received, index - 1), col("previous.greatest"))
        gap = struct((prev_s_no + 1).alias("gap_from"), (s_no - 1).alias("gap_to"))
        return when(prev_s_no + 1 < s_no, gap)

    return (
        OrderedRows.of(
            materialize(build_sequence_bitmaps(readings)), ["station_id"], ["word"]
        )
        .with_previous("greatest")
        .rows()
        .withColumn("present", bitmaps.numbers(col("word"), col("bits")))
        .select(
            "station_id", inline(array_compact(transform(received, get_preceding_gap)))
        )
        .withColumn("missing", attempts("gap_from", "gap_to"))
    )


def attribute_losses(
    archive: DataFrame, dead_letters: DataFrame, documents: DataFrame
) -> DataFrame:
    """Classify each station's missing sequence numbers as dead-lettered, index-only or unexplained.

    All three inputs need ``station_id`` and ``s_no``. Set differences are computed on bitmap
    words, so the missing sequence numbers are never enumerated.
    """
    sources = {"archived": archive, "refused": dead_letters, "indexed": documents}
    archived, rejected, indexed = (
        filter_numbered(df).select(*SEQUENCE_KEY, lit(name).alias("source"))
        for name, df in sources.items()
    )
    s_no_by_source = {
        name: when(col("source") == name, col("s_no")) for name in sources
    }
    bitmap_words = materialize(
        archived.union(rejected)
        .union(indexed)
        .groupBy("station_id", bitmaps.word("s_no").alias("word"))
        .agg(
            *(bitmaps.bits(s_no).alias(name) for name, s_no in s_no_by_source.items()),
            F.min(s_no_by_source["archived"]).alias("least"),
            F.max(s_no_by_source["archived"]).alias("greatest"),
        )
    )
    sequence_ranges = bitmap_words.groupBy("station_id").agg(
        F.min("least").alias("first"), F.max("greatest").alias("last")
    )
    range_mask = bitmaps.range_mask(col("word"), col("first"), col("last"))
    missing_bits = range_mask.bitwiseAND(bitwise_not("archived"))
    missing_count = attempts("first", "last") - bitmaps.cardinality("archived")
    dead_letter_count = bitmaps.cardinality(missing_bits.bitwiseAND(col("refused")))
    index_only_count = bitmaps.cardinality(
        missing_bits.bitwiseAND(col("indexed")).bitwiseAND(bitwise_not("refused"))
    )
    return (
        lookup_join(bitmap_words, sequence_ranges.dropna(), ["station_id"])
        .groupBy("station_id", "first", "last")
        .agg(
            missing_count.alias("missing"),
            dead_letter_count.alias("dead_lettered"),
            index_only_count.alias("index_only"),
            (missing_count - dead_letter_count - index_only_count).alias("unexplained"),
        )
        .drop("first", "last")
    )


def extract_dead_letter_keys(envelopes: DataFrame) -> DataFrame:
    """Extract integer ``station_id`` and ``s_no`` values from dead letters in strict JSON."""
    message = let(
        strict_json.whole_object(col("envelope")),
        lambda envelope: strict_json.as_object(
            strict_json.member(envelope, "original_value")
        ),
    )

    def parse_key(obj: Column) -> Column:
        return struct(
            *(
                strict_json.as_integer(strict_json.member(obj, n)).alias(n)
                for n in SEQUENCE_KEY
            )
        )

    return with_struct_fields(
        envelopes.select("envelope"), let(message, parse_key)
    ).drop("envelope")


def topic_drop_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and deduplicate raw messages, then compute drop rates for the dashboard."""
    return compute_accepted_drop_rates(read_table(spark, folder, "status_messages"))


def drop_rate_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archived station's drop rate, with and without duplicates."""
    return compute_station_drop_rates(read_table(spark, folder, "archive_readings"))


def drop_rate_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drop rates per station and sequence run to account for counter resets."""
    return compute_run_drop_rates(read_table(spark, folder, "archive_readings"))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find all ranges of sequence numbers missing from the archive."""
    return find_sequence_gaps(read_table(spark, folder, "archive_readings"))


def loss_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive's missing sequence numbers against the dead letters and the index."""
    return attribute_losses(
        read_table(spark, folder, "archive_readings"),
        extract_dead_letter_keys(read_table(spark, folder, "dead_letters")),
        read_table(spark, folder, "index_documents"),
    )
