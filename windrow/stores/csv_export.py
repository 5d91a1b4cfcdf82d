"""Export key-value pairs as RFC 4180 CSV that round-trips losslessly."""

import time

from pyspark.sql import DataFrame, SparkSession

# Spark's defaults trim values, normalise line endings, and treat backslash and NUL as escapes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_pairs(state_df: DataFrame, folder: str) -> str:
    """Export ``entry_key`` and ``entry_value`` to CSV and return the output path.

    The output directory is named after the current epoch second. Each part file has the header
    ``key,value``.
    """
    path = f"{folder}/{int(time.time())}.csv"
    state_df.select("entry_key", "entry_value").toDF("key", "value").write.csv(
        path, **_CSV_OPTIONS
    )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as ``entry_key`` and ``entry_value``. Empty fields become empty strings."""
    pairs_df = spark.read.csv(
        path, "key string, value string", multiLine=True, **_CSV_OPTIONS
    )
    return pairs_df.toDF("entry_key", "entry_value").fillna("")
