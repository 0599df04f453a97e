"""Connected components of items that are transitively linked by shared values.

Items that share a value get an edge to the smallest of them, which avoids pairwise edges. The graph is
then contracted by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of iterations is logarithmic in the length of the longest path,
and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from caretrail.operators.reshape import explode_rows
from caretrail.operators.skew import with_group_totals
from caretrail.sources.workspace import materialize


def find_connected_components(
    memberships: DataFrame, item_col: str, value_col: str
) -> DataFrame:
    """Map each item to ``group_id``, the smallest item in its connected component.

    ``memberships`` pairs items with non-null values and is scanned twice. The smallest item of each
    component has no row in the output.
    """
    pairs = memberships.select(
        col(item_col).alias("node"), col(value_col).alias("value")
    )
    with_parent = with_group_totals(pairs, "value", ["node"], parent=(F.min, "node"))
    stars = contract_to_stars(
        with_parent.filter(col("node") != col("parent"))
        .select("node", "parent")
        .distinct()
    )
    return stars.select(col("node").alias(item_col), col("parent").alias("group_id"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from ``node`` to a smaller ``parent`` until each node has one edge, to its component's minimum."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, parent = col("node"), col("parent")
    adjacency = edges.select(
        explode_rows(("centre", "neighbour"), [(node, parent), (parent, node)])
    )
    with_parent = with_group_totals(
        adjacency, "centre", ["neighbour"], parent=(F.min, least("centre", "neighbour"))
    )
    return with_parent.filter(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min_parent = with_group_totals(
        edges, "node", ["parent"], lowest=(F.min, "parent")
    )
    child_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return with_min_parent.select(
        child_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        explode_rows(
            ("node", "parents", "children"),
            [(col("node"), 1, 0), (col("parent"), 0, 1)],
        )
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("children")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()
