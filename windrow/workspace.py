"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from windrow.filesystem import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A function that evaluates a DataFrame once and returns a copy backed by shared storage.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which all executors must be able to access.

    Falls back to a temporary directory only in local mode, and only if none is configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="windrow-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_job_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path for one job's stored data and streaming checkpoints."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a new path on shared storage by default.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    path = path or new_job_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, materializer: Materializer, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materializer(rows.observe(observation, *aliased_metrics)), observation.get


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes Parquet tables to shared storage, and delete them on exit.

    Intended for iterative self-joins. A checkpoint inherits Spark's size estimate, which is
    squared on every iteration until query planning takes longer than execution. A Parquet
    table has accurate size statistics.
    """
    scratch_dir = Folder(spark, new_job_folder(spark, "passes"))
    try:
        yield lambda rows: store(rows, scratch_dir.child(uuid.uuid4().hex).path)
    finally:
        scratch_dir.remove()
