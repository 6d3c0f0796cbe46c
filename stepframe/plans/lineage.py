"""Lineage over datasources and analyses: node classes and reachability.

Nodes are datasources and analyses.  A datasource is *internal* when the
analysis that created it also uses it.  Edges: ``produces`` (analysis ->
datasource it created, for non-internal datasources) and ``uses``
(datasource -> analysis reading it, except an internal datasource into its own
producer); edges touch only existing nodes and internal nodes are never
entered.  Reachability is computed for all start nodes at once by path
doubling over the edge table (see :func:`closure`), with every
round checkpointed so its plan stays flat however deep the graph is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def classify(datasources: DataFrame, uses: DataFrame) -> DataFrame:
    """datasource_id, node_kind (internal / output / source), producer, consumers (distinct analyses using it)."""
    u = uses.select("analysis_id", "datasource_id").distinct()
    consumers = u.groupBy("datasource_id").agg(F.count(F.lit(1)).alias("consumers"))
    self_use = u.select(F.col("datasource_id").alias("_d"), F.col("analysis_id").alias("_a"), F.lit(True).alias("_self"))
    d = datasources.select("datasource_id", F.col("created_by_analysis_id").alias("producer"))
    j = d.join(self_use, (d["datasource_id"] == self_use["_d"]) & (d["producer"] == self_use["_a"]), "left")
    kind = F.when(F.col("_self").isNotNull(), "internal").when(F.col("producer").isNotNull(), "output").otherwise("source")
    return j.join(consumers, "datasource_id", "left").select(
        "datasource_id", kind.alias("node_kind"), "producer", F.coalesce("consumers", F.lit(0)).alias("consumers")
    )


def edges(datasources: DataFrame, analyses: DataFrame, uses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes ``(node_id, node_type, internal)``, edges ``(src, dst)`` between visible nodes."""
    kinds = classify(datasources, uses)
    ds_nodes = kinds.select(F.col("datasource_id").alias("node_id"), F.lit("datasource").alias("node_type"), (F.col("node_kind") == "internal").alias("internal"))
    an_nodes = analyses.select(F.col("analysis_id").alias("node_id"), F.lit("analysis").alias("node_type"), F.lit(False).alias("internal"))
    nodes = ds_nodes.unionByName(an_nodes)
    visible = nodes.where(~F.col("internal")).select("node_id")
    produces = kinds.where((F.col("node_kind") == "output")).select(F.col("producer").alias("src"), F.col("datasource_id").alias("dst"))
    used = uses.select(F.col("datasource_id").alias("src"), F.col("analysis_id").alias("dst"))
    e = produces.unionByName(used).distinct()
    e = e.join(visible.withColumnRenamed("node_id", "src"), "src", "left_semi").join(visible.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
    return nodes, e.select("src", "dst")


def closure(edge_df: DataFrame) -> DataFrame:
    """Shortest hop count of every reachable pair ``(src, dst, hops)``, nodes reaching themselves at 0.

    Path doubling: each round joins the known distances with themselves, so a
    path of length L is found after about log2(L) rounds (a breadth-first
    search needs L).  Each round is checkpointed and the loop stops when a round
    adds no pair and shortens no distance.
    """
    nodes = edge_df.select(F.col("src").alias("n")).union(edge_df.select(F.col("dst").alias("n"))).distinct()
    d = (
        edge_df.select("src", "dst", F.lit(1).alias("hops"))
        .unionByName(nodes.select(F.col("n").alias("src"), F.col("n").alias("dst"), F.lit(0).alias("hops")))
        .groupBy("src", "dst").agg(F.min("hops").alias("hops"))
        .checkpoint(eager=True)
    )
    stats = d.agg(F.count(F.lit(1)), F.sum("hops")).first()
    while True:
        a = d.select("src", F.col("dst").alias("_mid"), F.col("hops").alias("_h1"))
        b = d.select(F.col("src").alias("_mid"), "dst", F.col("hops").alias("_h2"))
        longer = a.join(b, "_mid").select("src", "dst", (F.col("_h1") + F.col("_h2")).alias("hops"))
        nd = d.unionByName(longer).groupBy("src", "dst").agg(F.min("hops").alias("hops")).checkpoint(eager=True)
        new_stats = nd.agg(F.count(F.lit(1)), F.sum("hops")).first()
        d = nd
        if tuple(new_stats) == tuple(stats):
            return d
        stats = new_stats


def reach(starts: DataFrame, edge_df: DataFrame, direction: str = "upstream") -> DataFrame:
    """Shortest hop counts from every start: ``starts(start_id)`` -> ``(start_id, node_id, hops)``.

    ``upstream`` follows edges backwards (who reaches the start), ``downstream`` forwards.
    Every start reaches itself at 0 hops, also without edges.
    """
    d = closure(edge_df)
    if direction == "upstream":
        pairs = d.select(F.col("dst").alias("start_id"), F.col("src").alias("node_id"), "hops")
    else:
        pairs = d.select(F.col("src").alias("start_id"), F.col("dst").alias("node_id"), "hops")
    found = pairs.join(starts.select("start_id").distinct(), "start_id", "left_semi").where(F.col("hops") > 0)
    own = starts.select("start_id", F.col("start_id").alias("node_id"), F.lit(0).alias("hops")).distinct()
    return own.unionByName(found)


def search(starts: DataFrame, edge_df: DataFrame) -> DataFrame:
    """``(start_id, node_id, hops)`` for all that lies downstream of a few starts, each start itself at 0 hops.

    A breadth-first search: each round follows the edges of the nodes found last, so only what the starts reach is ever
    read or kept. For many starts at once :func:`reach` needs fewer rounds.
    """
    checkpoint_dir(edge_df.sparkSession)
    edge_df = edge_df.select(F.col("src").alias("node_id"), "dst").checkpoint(eager=True)
    last = starts.select("start_id", F.col("start_id").alias("node_id"), F.lit(0).alias("hops")).distinct().checkpoint(eager=True)
    found = last
    while not last.isEmpty():
        ahead = last.join(edge_df, "node_id").select("start_id", F.col("dst").alias("node_id"), (F.col("hops") + 1).alias("hops")).distinct()
        last = ahead.join(found, ["start_id", "node_id"], "left_anti").checkpoint(eager=True)
        found = found.unionByName(last)
    return found


def waves(needs: DataFrame) -> DataFrame:
    """``(node, wave)`` for every node of ``needs(node, needed)``: 1 + the largest wave of what it needs.

    Nodes that need nothing have wave 0 and are absent. The wave is null for nodes on a cycle and for all that need
    them. Each round settles the edges whose needed node waits for nothing any more, so there are as many rounds as waves.
    """
    checkpoint_dir(needs.sparkSession)
    state = needs.select("node", "needed", F.lit(None).cast("int").alias("settled")).distinct().checkpoint(eager=True)
    still, before, wave = state.count(), None, 0
    while still and still != before:
        waiting = state.where("settled is null").select(F.col("node").alias("needed"), F.lit(True).alias("waits")).distinct()
        free = F.col("settled").isNull() & F.col("waits").isNull()
        state = state.join(waiting, "needed", "left").select("node", "needed", F.when(free, wave).otherwise(F.col("settled")).alias("settled"))
        state = state.checkpoint(eager=True)
        still, before, wave = state.where("settled is null").count(), still, wave + 1
    stuck = F.count_if(F.col("settled").isNull()) > 0
    return state.groupBy("node").agg(F.when(~stuck, F.max("settled") + 1).alias("wave"))
