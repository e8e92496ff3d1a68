"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.joins import null_safe_join
from shiftledger.sources.workspace import stage_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`src`, `dst`) with a representative node as `component`.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours, then rebuilds the edges between the merged nodes. Reseeding the hash each iteration
    is expected to eliminate at least a quarter of the connected nodes, so even a long chain takes
    O(log n) iterations. Neighbours are only aggregated, never collected into adjacency lists.

    Nodes that have only self-loops are excluded.
    """
    merge_history = []
    edges_df = _simplify_edges(edges_df)
    while not edges_df.isEmpty():
        targets_df = _select_merge_targets(edges_df, seed=len(merge_history))
        merge_history.append(targets_df)
        edges_df = _simplify_edges(
            _map_nodes_to_components(
                _map_nodes_to_components(edges_df, "src", targets_df), "dst", targets_df
            )
        )
    if not merge_history:
        return edges_df.toDF("node", "component")

    # Compose the mappings in reverse so that the large early ones are joined only once each.
    components_df = merge_history.pop()
    for previous_targets_df in reversed(merge_history):
        components_df = _map_nodes_to_components(
            previous_targets_df, "component", components_df
        )
    return components_df


def with_component(df: DataFrame, node: Column, edges_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    return _map_nodes_to_components(
        df.withColumn("component", node), "component", connected_components(edges_df)
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    sorted_endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return stage_as_parquet(
        edges_df.filter(F.col("src") != F.col("dst"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    candidates_df = edges_df.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(hash_sort_key("src"), hash_sort_key("dst")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _map_nodes_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unmatched nodes unchanged."""
    lookup_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined_df = null_safe_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")
