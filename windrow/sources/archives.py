"""Read archives of flat readings written by Windrow or by other tools."""

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.filesystem import Folder
from windrow.stores.archive import Archive


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a Windrow archive, or recursively from all Parquet files under a path.

    Legacy archives use ``station_ID/date=DATE`` directories, which Spark cannot discover as
    partitions. Their files contain all seven fields, so the directory names are not needed.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"The archive {path} does not exist")
    archive = Archive(spark, path)
    if archive.exists():
        return archive.read().select(*schemas.READING_FIELDS)
    if not folder.has_file(".parquet"):
        raise FileNotFoundError(f"The archive {path} holds no Parquet files")
    return (
        spark.read.schema(schemas.READING_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .parquet(path)
    )
