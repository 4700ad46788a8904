"""Traverse a hierarchy stored as a parent-child adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count, explode

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.scratch import materialize

PATH_SEPARATOR = " > "


def build_root_paths(
    frame: DataFrame, node_col: str, parent_col: str, label_col: str
) -> DataFrame:
    """Return the unique ID and ``path`` (labels from root to node) of each node connected to a root.

    A root has a null parent. Nodes in a cycle, nodes with a missing parent, and their descendants are excluded.

    Uses pointer jumping: each iteration prepends the path of a node's furthest known ancestor, doubling the depth
    covered, so a depth of 1,000 takes ten iterations. Tree levels are contiguous, so once an iteration resolves no
    paths, none of the remaining paths can reach a root.
    """
    is_resolved = col("_above").isNull()
    paths_df = frame.select(
        node_col, col(parent_col).alias("_above"), array(label_col).alias("path")
    )
    resolved_dfs = [paths_df.filter(is_resolved)]
    while not resolved_dfs[-1].isEmpty():
        unresolved_df = paths_df.filter(~is_resolved)
        ancestors_df = union_by_name([*resolved_dfs, unresolved_df]).toDF(
            "_above", "_next", "_prefix"
        )
        extended_df = lookup_join(unresolved_df, ancestors_df, "_above").select(
            node_col,
            col("_next").alias("_above"),
            concat("_prefix", "path").alias("path"),
        )
        paths_df = materialize(extended_df)
        resolved_dfs.append(paths_df.filter(is_resolved))
    return union_by_name(resolved_dfs).drop("_above")


def count_descendants(paths_df: DataFrame, node_col: str) -> DataFrame:
    """Count each node's ``descendants`` at any depth. The paths must consist of node IDs."""
    path_nodes_df = paths_df.select(explode("path").alias(node_col))
    return path_nodes_df.groupBy(node_col).agg((count("*") - 1).alias("descendants"))
