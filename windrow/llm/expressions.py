"""Shared column expressions for operators that do not run Python on executors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    element_at,
    lit,
    sequence,
    size,
    transform,
    when,
)


def one_based_range(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the given 1-based positions. ``items`` must be cheap to evaluate."""
    remaining_positions = array_except(one_based_range(size(items)), positions)
    return transform(remaining_positions, lambda pos: element_at(items, pos))
