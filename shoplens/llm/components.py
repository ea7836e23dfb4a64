"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them.

    ``links`` holds (a, b).  The smallest neighbour is found with a map-side aggregate, so
    a node with very many neighbours costs one row per task there.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: BIGINT); the component is the
    smallest node it holds.

    Alternates two steps until nothing changes: larger neighbours of a node are linked to
    its smallest neighbour, then the smaller ones are.  The number of rounds grows with
    the logarithm of the longest chain.  Every round is checkpointed to the shared folder.
    Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    mark = None
    for _ in range(max_rounds):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark or not seen[0]:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(now.select("b", "b")).distinct())
        mark = seen
        both = now.union(now.select("b", "a"))
        large = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        joined = _to_smallest(large)
        now = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(joined.select("a", "least")).where("a <> b").distinct().checkpoint())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
