"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """node, root: the smallest node reachable from every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it knows, then its smaller neighbours likewise.
    Each keeps the components and adds no edge, and the number of rounds grows with the
    logarithm of the largest component, not with its diameter. A node with very many
    neighbours is met as one edge per row, and its smallest is found by an aggregate.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(spark, current.distinct(), "components")
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Now every edge leads from a larger node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        following = small.union(least.select("a", F.col("m").alias("b"))).distinct()
        following = materialize(spark, following, "components")
        changed = following.exceptAll(current).limit(1).count()
        if not changed and following.count() == current.count():
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current = following
