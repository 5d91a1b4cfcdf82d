"""Group activity into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from windrow.functions.epoch import MICROS_PER_SECOND
from windrow.operators.sequenced import OrderedRows
from windrow.workspace import materialize


def sessionize(spans_df: DataFrame, keys: Sequence[str], max_gap_s: int) -> DataFrame:
    """Add ``session_no``, and ``pause_us`` on each span that starts a session after a gap.

    Spans run from ``first_at`` to ``last_at`` and must not overlap within a key. Build them by
    pre-aggregating events over periods no longer than ``max_gap_s``. This preserves all session
    boundaries and leaves at most one row per key and period, regardless of event volume.
    """
    gap_us = unix_micros("first_at") - unix_micros("previous.last_at")
    is_same_session = gap_us <= max_gap_s * MICROS_PER_SECOND
    return (
        OrderedRows.of(materialize(spans_df), keys, ["first_at"])
        .with_previous("last_at")
        .with_run_no(is_same_session)
        .rows()
        .select(
            *spans_df.columns,
            col("run_no").alias("session_no"),
            when(~is_same_session, gap_us).alias("pause_us"),
        )
    )
