"""Link resolution and connected components, in a number of iterations logarithmic in the chain or component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from wardline.operators.joins import lookup_join, union_by_name
from wardline.sources.scratch import stage


def resolve_link_targets(links_df: DataFrame) -> DataFrame:
    """Resolve each ``(node, target)`` link to its final target, returning ``(node, target, hops)``.

    Links must be acyclic, with at most one outgoing link per node. Uses pointer jumping: each iteration points a node
    at its target's target, doubling the distance covered. Resolved nodes are not rewritten.
    """
    all_links_df = stage(
        links_df.select("node", "target", lit(1).cast("bigint").alias("hops"))
    )
    pending_df, resolved_dfs = all_links_df, []
    while not pending_df.isEmpty():
        next_links_df = all_links_df.toDF("target", "next_target", "next_hops")
        updated_df = stage(
            lookup_join(pending_df, next_links_df, ["target"], "left").select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                col("next_target").isNotNull().alias("moved"),
            )
        )
        pending_df = updated_df.where("moved").drop("moved")
        resolved_dfs.append(updated_df.where("NOT moved").drop("moved"))
        all_links_df = union_by_name([pending_df, *resolved_dfs])
    return all_links_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected edges ``(node, other)``, where the root is the component's smallest node.

    Roots have no row of their own. Each iteration links every node to its smallest neighbour, contracts the resulting
    trees to their roots, and passes the remaining edges between roots to the next iteration.
    """
    remaining_df = stage(_canonicalize_edges(edges_df))
    components_df = remaining_df.toDF("node", "root").where(lit(False))
    while not remaining_df.isEmpty():
        parents_df = remaining_df.groupBy("node").agg(F.min("other").alias("target"))
        roots_df = resolve_link_targets(parents_df).select(
            "node", col("target").alias("root")
        )
        components_df = stage(merge_components(components_df, roots_df))
        remaining_df = stage(
            _canonicalize_edges(
                _replace_with_root(
                    _replace_with_root(remaining_df, "node", roots_df),
                    "other",
                    roots_df,
                )
            )
        )
    return components_df


def merge_components(components_df: DataFrame, root_mapping_df: DataFrame) -> DataFrame:
    """Merge two ``(node, root)`` mappings. ``root_mapping_df`` must only connect roots of ``components_df``."""
    return union_by_name(
        [_replace_with_root(components_df, "root", root_mapping_df), root_mapping_df]
    )


def star_edges(members: DataFrame, group: list[str]) -> DataFrame:
    """Return an edge from each node to the smallest node in its group, avoiding an edge for every pair.

    ``members`` must have ``node`` and the ``group`` columns; the result adds ``other``. Singleton groups are dropped.
    """
    hubs_df = members.groupBy(*group).agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    return lookup_join(members, stage(hubs_df.where("size > 1").drop("size")), group)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    larger = greatest("node", "other")
    smaller = least("node", "other")
    return (
        edges_df.where("node != other")
        .select(larger.alias("node"), smaller.alias("other"))
        .distinct()
    )


def _replace_with_root(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots_df.toDF(node_col, "_root"), [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).select(
        *df.columns
    )
