"""Connected components of a link table, by alternating large-star and small-star rounds.

Each round points neighbours at the smallest node seen around them, with one aggregation and one join per half.
No node's neighbours are gathered in one place, so a component with a large share of all nodes is as cheap as
many small ones. The number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved

#: Links that one task takes in a round. A round over few links in many tasks would mostly write tiny files.
LINKS_PER_TASK = 50_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another node; component is its smallest reachable node.

    Nodes that occur in no link, or only in links to themselves or to null, are absent. An empty table gives none.
    """
    ends = (F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    known = F.col(left).isNotNull() & F.col(right).isNotNull()
    edges = saved(links.where(known & (F.col(left) != F.col(right))).select(*ends).distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        tasks = 1 + now[0] // LINKS_PER_TASK
        edges = edges.coalesce(tasks)
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(moved.unionAll(least.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
