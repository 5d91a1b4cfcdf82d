"""Connected components for graphs of any size, using distributed union-find."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from windrow.llm.kernels.union_find import unite
from windrow.operators.skew import LookupTable
from windrow.workspace import Materializer

EDGE_SCHEMA = "node bigint, root bigint"


def find_component_roots(edges: DataFrame, materialize: Materializer) -> LookupTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``root``; materialize the edges first if they
    are expensive to compute. Each iteration halves all paths with a join, then runs union-find per
    partition to merge each node's candidate roots. Edges are partitioned by their larger endpoint
    to avoid skew on a component's root. Iteration stops when every non-root node has degree 1.
    """
    while True:
        endpoints = edges.select("node", "root").union(edges.select("root", lit(None)))
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("root"), count("*").alias("degree")
        )
        progress = Observation()
        children = nodes.dropna().observe(
            progress, count_if(col("degree") > 1).alias("open")
        )
        min_roots = LookupTable.of(children.drop("degree"))
        if not progress.get["open"]:
            return min_roots
        relabeled = (
            relabel(edges, "root", min_roots)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(relabeled.mapInArrow(unite, EDGE_SCHEMA).distinct())


def relabel(df: DataFrame, col_name: str, roots: LookupTable) -> DataFrame:
    """Replace each value in a column with its root, leaving unmatched values unchanged."""
    lookup = roots.select(col("node").alias(col_name), col("root").alias("_root"))
    joined = lookup.join(df, [col_name], "left")
    return joined.withColumn(col_name, coalesce("_root", col_name)).select(*df.columns)
