"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import written


def _with_least(links: DataFrame, nodes: DataFrame, limit: int) -> DataFrame:
    """``links`` with the ``least`` neighbour of ``a``, read from ``nodes`` (``a``, ``least`` and ``n``, the links of ``a``).

    The links of one node are spread over several keys, ``limit`` on each.  Nodes
    that need more than one key are broadcast: at most all links / ``limit``.
    """
    parts = F.ceil(F.col("n") / limit).cast("int")
    crowded = nodes.filter(F.col("n") > limit).select("a", parts.alias("parts"))
    part = F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).cast("int")
    spread = links.join(F.broadcast(crowded), "a", "left").select("a", "b", part.alias("part"))
    each = nodes.filter("n > 0").select("a", "least", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return spread.join(each, ["a", "part"]).select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger ones, then to its smaller ones.  Links stay as
    many as there are, and paths shrink to stars in a logarithmic number of
    rounds.  Each round is written as a table.  A node with very many links is spread over
    several tasks.  Self-links are allowed.
    """
    def down(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    nodes = written(links.select(*down(F.col("a"), F.col("b"))).distinct())
    edges, before = nodes.filter("a <> b"), None
    # No more than two nodes for every shuffle partition exceed this.
    limit = 1 + nodes.count() // (2 * int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count_if(F.expr("b > a")).alias("n"))
        large = (_with_least(both.filter("b > a"), smallest, limit)
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        small = (_with_least(large, smallest, limit).select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
                 .unionByName(smallest.select("a", F.col("least").alias("b"))))
        edges = written(small.distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        edges.select(F.col("a").alias("node")), "node", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
