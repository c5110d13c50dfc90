"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from tickloom.operators.joins import lookup_join
from tickloom.storage import CheckpointFn, make_checkpointer


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The two columns of ``edges`` are the endpoints of each edge. Each iteration points every node
    at its smallest neighbour, contracts the resulting trees to their roots and continues with the
    edges between roots. The number of iterations is logarithmic in component size, regardless of
    diameter. Every step is an aggregation or a skew-aware lookup join, so even a giant component
    is never processed by a single task.
    """
    checkpoint = make_checkpointer(edges.sparkSession, "connected-groups")
    edges = checkpoint(_normalize_edges(edges.toDF("low", "high")))
    components = parents = _resolve_roots(edges, checkpoint)
    while True:
        hashed_edges = edges.withColumn("link", xxhash64("low", "high"))
        root_edges = _relabel_nodes(
            _relabel_nodes(hashed_edges, "low", parents, "link"),
            "high",
            parents,
            "link",
        )
        edges = checkpoint(_normalize_edges(root_edges).distinct())
        if edges.isEmpty():
            return components.select("node", "root")
        parents = _resolve_roots(edges, checkpoint)
        components = checkpoint(
            _relabel_nodes(components, "root", parents, "node").unionByName(parents)
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("low", "high")
    ordered = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return ordered.where(col("low") != col("high"))


def _resolve_roots(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Point each node at its smallest neighbour, then apply pointer jumping until convergence."""
    parents = checkpoint(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    )
    while True:
        updated = checkpoint(
            _relabel_nodes(
                parents.withColumn("before", col("root")), "root", parents, "node"
            )
        )
        parents = updated.drop("before")
        if updated.where(col("before") != col("root")).isEmpty():
            return parents


def _relabel_nodes(
    df: DataFrame, column: str, parents: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    targets = parents.select(col("node").alias(column), col("root").alias("target"))
    joined = lookup_join(df, targets, [column], salt_column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
