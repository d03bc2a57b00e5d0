"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
long paths, the number of edges never grows, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.runtime import write_scratch_table, working_tables


def group_linked_members(links: DataFrame, member_col: str) -> DataFrame:
    """Group members that are linked, directly or transitively, by equal values in all other columns.

    Returns ``member_col`` and ``root``, the smallest member of its group. The roots themselves are omitted.
    """
    link_keys = [name for name in links.columns if name != member_col]
    # Linking each member to the smallest member with the same key gives the same components as linking all pairs.
    min_members = links.groupBy(*link_keys).agg(F.min(member_col).alias("parent"))
    edges = lookup_join(links, min_members, link_keys, "inner").select(
        F.col(member_col).alias("node"), "parent"
    )
    return connected_components(edges).toDF(member_col, "root")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list, ignoring self-loops and edges with a null endpoint.

    Returns ``node`` and ``root``, the smallest node in its component. The roots themselves are omitted.
    """
    oriented = pairs.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    with working_tables(pairs.sparkSession, "edges") as write_table:
        # Unlike a checkpoint, writing a table also resets the size estimates that each join inflates.
        edges = write_table(oriented.filter("node != parent").distinct())
        while not _is_star_forest(edges):
            edges = write_table(_merge_parents(write_table(_compress_paths(edges))))
        return write_scratch_table(edges.toDF("node", "root"), "components")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to the node's smallest parent."""
    joined_df = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("as_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("as_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()
