"""Small helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, lit, transform, try_divide


def column(col: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and parsed once at plan time."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def percent(numerator: Column | str, total: Column | str) -> Column:
    """Return ``100 * numerator / total``, or null if the total is 0 or null."""
    return try_divide(
        100 * column(numerator).cast("double"), column(total).cast("double")
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))
