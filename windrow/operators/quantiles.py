"""Compute exact quantiles from value histograms, without collecting a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from windrow.functions.columns import column
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import lookup_join
from windrow.workspace import materialize


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram with one row per key and value.

    ``at_or_below`` is the cumulative row count and ``total`` is the key's row count.
    ``extra_aggs`` are computed per key and value. Group the result by its keys and aggregate it
    with :func:`percentile` or :func:`median`.
    """
    histogram_df = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("_rows"), *extra_aggs)
    )
    totals_df = histogram_df.groupBy(*keys).agg(F.sum("_rows").alias("total"))
    return (
        OrderedRows.of(
            lookup_join(histogram_df, totals_df, keys),
            keys,
            [value_col],
            spread_like=histogram_df,
        )
        .with_running_sum(at_or_below=col("_rows"))
        .rows()
        .drop("_rows")
    )


def percentile(value_col: Column | str, pct: int) -> Column:
    """Return the smallest value with at least ``pct`` percent of the rows at or below it."""
    return _min_value_where(value_col, 100 * col("at_or_below") >= pct * col("total"))


def median(value_col: Column | str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = _min_value_where(value_col, 2 * col("at_or_below") > col("total"))
    return (percentile(value_col, 50) + upper_median) / 2


def _min_value_where(value_col: Column | str, condition: Column) -> Column:
    return F.min(when(condition, column(value_col)))
