"""Connected components of a large graph, by repeated star contraction.

Every node is pointed at the smallest neighbour it knows, first along its
larger neighbours and then along its smaller ones, until each component is a
star around its smallest node. The number of passes grows with the logarithm of
the longest chain. Each pass is written to the shared checkpoint folder, so a
lost executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeframe.session import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another node.

    ``edges`` has two columns of one orderable type, in any direction; repeated
    edges, loops and edges with a NULL end add nothing. ``root`` is the smallest
    node of the component. No edges give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    links = write_table(links.distinct(), "links")
    state = _checksum(links)
    while True:
        links = write_table(_toward_smaller(_toward_larger(links)), "links")
        before, state = state, _checksum(links)
        if state == before:
            return links


def _toward_larger(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour (or itself)."""
    both = links.union(links.select("root", "node"))
    smallest = write_table(
        both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low")),
        "smallest",
    )
    moved = both.join(smallest, "node").where(F.col("root") > F.col("node"))
    return moved.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Point each node, and its smaller neighbours, at the smallest of them."""
    links = write_table(links, "links")
    smallest = write_table(links.groupBy("node").agg(F.min("root").alias("low")), "smallest")
    moved = links.join(smallest, "node").where(F.col("root") != F.col("low"))
    return moved.select(F.col("root").alias("node"), F.col("low").alias("root")).union(smallest).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
