"""Select one row per key, and report the top N groups with an Other bucket for the rest."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from windrow.workspace import materialize

OTHER = "Other"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's first row in sort order, with ``extra_aggs`` over all its rows."""
    return _one_per_key(df, keys, order_cols, min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row in sort order, with ``extra_aggs`` over all its rows."""
    return _one_per_key(df, keys, order_cols, max_by, extra_aggs)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Select one row per key.

    Uses an aggregate rather than a window, so each map task shuffles only one candidate per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_cols)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def top_with_other(
    groups_df: DataFrame,
    key: str,
    top_n: int,
    bucket_aggs: Sequence[Column],
    most: str | None = None,
) -> DataFrame:
    """Return the ``top_n`` groups and aggregate the rest into a single Other row.

    ``groups_df`` has one row per non-null key. Groups are ranked by the ``most`` column,
    descending, and then by key. ``bucket_aggs`` aggregate the groups in each bucket, so ratios
    for Other are computed from its own totals. The result has the key as ``bucket`` and its
    1-based rank as ``place``, which is null for Other.
    """
    groups_df = materialize(groups_df)
    sort_key = struct((-col(most) if most else lit(0)).alias("_rank"), key)
    ranks_df = (
        groups_df.select(sort_key.alias("entry"))
        .orderBy("entry")
        .limit(top_n)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(posexplode(f"entries.{key}").alias("place", key))
        .withColumn("place", col("place") + 1)
    )
    bucket = when(col("place").isNull(), OTHER).otherwise(col(key).cast("string"))
    return (
        groups_df.join(broadcast(ranks_df), key, "left")
        .groupBy(bucket.alias("bucket"), "place")
        .agg(*bucket_aggs)
    )
