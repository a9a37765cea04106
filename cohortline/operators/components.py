"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.operators.rows import union_by_name
from cohortline.sources.storage import (
    limit_output_files,
    create_scratch_folder,
    store_in,
)

# Broadcast the per-node minimums up to this many edges. No step adds edges, so one count is enough.
BROADCAST_EDGES = 500_000


def _min_neighbours(edges: DataFrame, should_broadcast: bool) -> DataFrame:
    min_df = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    return F.broadcast(min_df) if should_broadcast else min_df


def _large_star(edges: DataFrame, should_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS higher")
    joined_df = null_safe_join(
        reversed_edges, _min_neighbours(edges, should_broadcast), ["node"]
    )
    return joined_df.select(
        F.col("higher").alias("node"), F.coalesce("lowest", "node").alias("other")
    )


def _small_star(edges: DataFrame, should_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        null_safe_join(
            edges, _min_neighbours(edges, should_broadcast), ["node"], "inner"
        )
        .select(source_node.alias("node"), F.col("lowest").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = union_by_name(
        [edges.selectExpr("node", "true AS points"), edges.selectExpr("other AS node")]
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("all"), F.count("points").alias("out")
    )
    return degrees.where((F.col("out") > 0) & (F.col("all") > 1)).isEmpty()


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Map each non-root node of a two-column edge list to its root, the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Paths shrink geometrically, the edge count never grows, and no adjacency
    list is collected in a single task. Returns the columns ``node`` and ``root``.

    Args:
        max_files: maximum number of files per edge checkpoint, if the caller knows a bound.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    distinct_edges = oriented_edges.where(F.col("node") != F.col("other")).distinct()
    folder = create_scratch_folder(edges.sparkSession)
    current_edges = store_in(folder, limit_output_files(distinct_edges, max_files))
    should_broadcast = current_edges.count() <= BROADCAST_EDGES
    while not _has_converged(current_edges):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        next_edges = _small_star(
            _large_star(current_edges, should_broadcast), should_broadcast
        )
        current_edges = store_in(folder, limit_output_files(next_edges, max_files))
        previous_folder.remove()
    return current_edges.withColumnRenamed("other", "root")
