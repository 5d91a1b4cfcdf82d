"""As-of join: match each left row with the latest right row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from windrow.operators.sequenced import OrderedRows
from windrow.workspace import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    tolerance: int | None = None,
) -> DataFrame:
    """Add ``match``: the latest right row with the same key at or before ``left_time``, or null.

    Times are integers, and a match may be at most ``tolerance`` older than the left row. ``match``
    is a struct of the right side's non-key columns; ties on time resolve to the greatest struct.
    Both sides are unioned into one sequence per key, so the work is linear regardless of how many
    rows share a key or timestamp.
    """
    payload = struct(*(name for name in right.columns if name not in join_keys))
    tagged_right = right.select(
        *join_keys, right_time.alias("_time"), payload.alias("_fact")
    )
    merged = (
        left.withColumn("_time", left_time)
        .unionByName(tagged_right, allowMissingColumns=True)
        .withColumns(
            {"_is_row": col("_fact").isNull(), "_tie": monotonically_increasing_id()}
        )
    )
    candidate = when(~col("_is_row"), struct("_time", "_fact"))
    match = col("_latest._fact")
    if tolerance is not None:
        match = when(col("_time") - col("_latest._time") <= tolerance, match)
    return (
        OrderedRows.of(materialize(merged), join_keys, ["_time", "_is_row", "_tie"])
        .with_max_before(_latest=candidate)
        .rows()
        .filter("_is_row")
        .select(*left.columns, match.alias("match"))
    )
