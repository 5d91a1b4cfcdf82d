"""Batch and streaming readers for the standard tables and Parquet directories."""

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.filesystem import Folder
from windrow.stores.table import APPEND_COMMITS_GLOB, Table

# Maximum bytes per micro-batch, used unless a file limit is specified.
BATCH_BYTES = 1 << 30


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table under ``folder``. It may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table as a batch DataFrame."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table as a streaming DataFrame."""
    return stream_files(spark, table_path(folder, name), schemas.TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, a directory or a table's append commits in file arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    elif Table(spark, path, schema).was_begun():
        reader = reader.option("recursiveFileLookup", True)
        path = f"{path}/{APPEND_COMMITS_GLOB}"
    return reader.parquet(path)
