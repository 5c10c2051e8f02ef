"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatula.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: rows (node, root) for every node that has an edge to another.

    `edges` has two columns of one sortable type.  Every round points the neighbours of
    each node at the smallest of them, first the larger neighbours, then the smaller
    ones, until nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Each round is checkpointed in the shared folder.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct().checkpoint()
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node <> root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.unionByName(smallest.select("node", F.col("least").alias("root"))).where("node <> root").distinct().checkpoint()
    return links
