"""Connected components of an undirected link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alumstar.session import work_root


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the least node among its neighbours and itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True if each node points to one root and no root points anywhere."""
    roles = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node that is not itself the least of its component.

    ``links`` has two columns of one type, in any order and with repeats; a NULL links nothing.
    Rounds grow with the logarithm of the longest chain; each is checkpointed in the shared
    folder, so a lost executor never forces earlier rounds to run again. Least nodes are found
    by map-side combined minima, so a node with very many links needs no task of its own.
    """
    work_root(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().checkpoint()
    while not _is_star_forest(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
