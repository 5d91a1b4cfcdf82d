"""Skew-aware ordered window functions that distribute hot keys across tasks.

A plain window sends all rows of a key through one task. Here a key that exceeds a task's fair
share is range-partitioned by its sort order into slices of similar size. Windows run within
slices, and cross-slice values come from a table with one summary row per slice. Slice boundaries
affect only load balance, never the result. Without hot keys this is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nvl,
    sort_array,
    struct,
    when,
)

from windrow.operators.skew import HotKeys, find_hot_keys
from windrow.workspace import materialize

_SLICE = "_slice"
_SLICES_PER_TASK = 4
_PROBES_PER_SLICE = 16

_WindowFunction = Callable[[Column, WindowSpec], Column]


class _Scan(NamedTuple):
    """A window calculation that can be split across slices.

    ``windowed`` runs over the rows of each slice, and again over the slices, each reduced to one
    value by ``summarize``. ``combine`` then merges a row's result with that of its slice.
    """

    windowed: _WindowFunction
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key. Chained calculations share one shuffle.

    The order columns must uniquely identify a row within its key.
    """

    _input: DataFrame
    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> Self:
        """Detect hot keys and choose their slice boundaries.

        This scans the input. If it is expensive to compute, either materialize it or pass a
        cheaper DataFrame with the same key and order columns as ``spread_like``.
        """
        distribution_df = (df if spread_like is None else spread_like).select(
            *keys, *order_cols
        )
        hot_keys = find_hot_keys(distribution_df, keys)
        if hot_keys is not None:
            df = _with_slice(df, distribution_df, hot_keys)
        return cls(df, df, tuple(keys), tuple(order_cols), hot_keys)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def with_previous(self, *columns: str) -> Self:
        """Add a ``previous`` struct of these input columns from the prior row, or null if none."""
        return self._with_neighbour("previous", columns, lag, max_by)

    def with_following(self, *columns: str) -> Self:
        """Add a ``following`` struct of these input columns from the next row, or null if none."""
        return self._with_neighbour("following", columns, lead, min_by)

    def with_max_before(self, **exprs: Column) -> Self:
        """Add each expression's maximum over the key's preceding rows; null for the first row."""
        return self._scan(
            exprs, _Scan(_over_preceding_rows(F.max), F.max, greatest), self._rows
        )

    def with_running_sum(self, **exprs: Column) -> Self:
        """Add each integer expression's running sum per key, including the current row."""
        temp_exprs = {f"_before_{name}": expr for name, expr in exprs.items()}
        preceding = self._scan(
            temp_exprs,
            _Scan(_over_preceding_rows(F.sum), F.sum, _null_safe_add),
            self._rows,
        )
        sums = {
            name: _null_safe_add(col(f"_before_{name}"), expr)
            for name, expr in exprs.items()
        }
        return replace(
            preceding, _rows=preceding._rows.withColumns(sums).drop(*temp_exprs)
        )

    def with_run_no(self, continues: Column) -> Self:
        """Add a 1-based ``run_no``. A new run starts wherever ``continues`` is false or null."""
        return self.with_running_sum(run_no=when(continues, 0).otherwise(1))

    def _with_neighbour(
        self,
        output_col: str,
        columns: Sequence[str],
        offset_fn: Callable,
        boundary_agg_fn: Callable,
    ) -> Self:
        scan = _Scan(
            windowed=lambda expr, window: offset_fn(expr).over(window),
            summarize=lambda expr: boundary_agg_fn(expr, struct(*self._order)),
            combine=coalesce,
        )
        return self._scan({output_col: struct(*columns)}, scan, self._input)

    def _scan(
        self, exprs: dict[str, Column], scan: _Scan, summary_source_df: DataFrame
    ) -> Self:
        """Add one window column per expression.

        ``summary_source_df`` is the cheapest DataFrame on which ``exprs`` can be evaluated.
        """
        windowed, summarize, combine = scan
        partition_cols = (
            list(self._keys) if self._hot is None else [_SLICE, *self._keys]
        )
        row_window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: windowed(expr, row_window) for name, expr in exprs.items()}
        )
        if self._hot is None:
            return replace(self, _rows=df)

        # One summary row per hot key and per boundary, both bounded by task count, not data size.
        slice_window = Window.partitionBy(*self._keys or [lit(0)]).orderBy(_SLICE)
        carry_df = (
            summary_source_df.filter(self._hot.matches)
            .groupBy(*partition_cols)
            .agg(*(summarize(expr).alias(name) for name, expr in exprs.items()))
            .select(
                struct(*partition_cols).alias("_group"),
                struct(
                    *(windowed(col(name), slice_window).alias(name) for name in exprs)
                ).alias("_carry"),
            )
        )
        joined_df = df.withColumn("_group", struct(*partition_cols)).join(
            broadcast(carry_df), "_group", "left"
        )
        combined = {name: combine(col(name), col("_carry")[name]) for name in exprs}
        return replace(
            self, _rows=joined_df.withColumns(combined).drop("_group", "_carry")
        )


def _over_preceding_rows(agg_fn: Callable[[Column], Column]) -> _WindowFunction:
    return lambda expr, window: agg_fn(expr).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def _with_slice(
    df: DataFrame, distribution_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a slice number that increases with a hot key's sort order and is 0 for other keys.

    As in range partitioning, the boundaries are quantiles of a bounded sample. They are passed
    to tasks as a scalar subquery, since thousands of literals would bloat the plan. The binary
    search over them is unrolled into projections, which keeps it in generated code.
    """
    sort_key = struct(*distribution_df.columns)
    n_slices = hot_keys.tasks * _SLICES_PER_TASK
    fraction = min(1.0, n_slices * _PROBES_PER_SLICE / hot_keys.rows)
    sample_df = distribution_df.filter(hot_keys.matches).sample(fraction, seed=0)
    quantiles = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, i: (i + 1) % _PROBES_PER_SLICE == 0,
    )
    boundaries = materialize(sample_df.agg(quantiles.alias("cuts"))).scalar()

    search_df = df.withColumn("_passed", when(hot_keys.matches, 0))
    slice_no = col("_passed")
    for power in reversed(range(n_slices.bit_length() + 1)):
        candidate = slice_no + (1 << power)
        reaches_boundary = get(boundaries, candidate - 1) <= sort_key
        search_df = search_df.withColumn(
            "_passed", when(reaches_boundary, candidate).otherwise(slice_no)
        )
    # The optimizer inlines projections when it traces a join key to its source, which here would
    # triple the expression at every step. A generator acts as an optimization barrier.
    return search_df.select(
        *df.columns, explode(array(nvl(slice_no, lit(0)))).alias(_SLICE)
    )
