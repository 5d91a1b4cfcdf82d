"""Size thresholds for selecting execution strategies. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# A key is never split across tasks unless its row count exceeds this threshold.
HOT_KEY_MIN_ROWS = IntSetting("spark.windrow.hotKey.minRows", 10_000)
# Maximum number of values that a single group may collect in task memory.
GROUP_MAX_VALUES = IntSetting("spark.windrow.group.maxValues", 500_000)
# Approximate maximum rows per task for high-cardinality aggregations.
TASK_MAX_ROWS = IntSetting("spark.windrow.task.maxRows", 500_000)
# Maximum measured size of a broadcast table.
BROADCAST_MAX_BYTES = IntSetting("spark.windrow.broadcast.maxBytes", 32 << 20)
# Approximate maximum number of stream rows processed and written as one slice.
SLICE_MAX_ROWS = IntSetting("spark.windrow.slice.maxRows", 50_000_000)
