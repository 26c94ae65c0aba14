"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import work_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
    return (both.join(lowest, "node").where("low > node")
            .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = (links.join(lowest, "node").where("low > lowest")
             .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
    return moved.union(lowest).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``node`` and ``low`` with ``low < node``.  Returns the same columns,
    one row per node that is not itself the smallest of its component.  Large-star and
    small-star steps alternate until the table no longer changes; the number of rounds grows
    with the logarithm of the number of nodes.  Each round is written to the shared checkpoint
    folder, so a lost executor costs no more than the tasks it was running.
    """
    work_root(links.sparkSession)
    links, before = links.distinct().checkpoint(), None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")),
                          F.sum(F.xxhash64("low", "node").cast("decimal(20,0)"))).first()
        if found == before or not found[0]:
            return links
        before = found
        links = _small_star(_large_star(links)).checkpoint()
