"""Mix documents of many sources to target weights, in DataFrame operations alone.

Every source gets a target in words and with it an exact quota of blocks.  A
tree deals these quotas to the output shards: each node draws, from the
multivariate hypergeometric distribution, how many blocks of each source go
to its left half, and the rest goes right.  So every shard is a fair sample of
the whole mix and the quotas are met to the block.  The tree has one row per
shard; documents only look up where their block went.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.ordering import running_totals
from salesmart.llm.tables import read_table, whole_text

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (one row each: ``source``, ``source_size``).

    Sources in order of their name, NULL last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``most`` times
    its source; what that leaves over goes to the others by weight.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int")))
    # Sources reach their limit in order of limit by weight.  What is left after those
    # that do gives the level, in words by weight, of all others.
    limit = F.col("source_size") * F.lit(float(most))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("limit", limit).withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.coalesce(F.least("limit", F.col("weight") * level), "limit").alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``good`` among ``total`` blocks are in ``draws`` of them, at quantile ``chance``.

    Sums the probabilities, each from its neighbour, over 9 standard deviations
    to both sides of the mean; what lies beyond is below a double's precision.
    """
    mean = draws * good / F.greatest(total, F.lit(1))
    spread = F.ceil(9 * F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1)))) + 9)
    low = F.greatest(F.lit(0), draws - (total - good), F.floor(mean) - spread).cast("long")
    high = F.least(good, draws, F.ceil(mean) + spread).cast("long")

    def next_weight(weight: Column, x: Column) -> Column:
        return weight * (good - x) * (draws - x) / ((x + 1.0) * (total - good - draws + x + 1.0))

    def start(**more: Column) -> Column:
        return F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), *[c.alias(k) for k, c in more.items()])

    def add(state: Column, x: Column) -> Column:
        return F.struct(F.coalesce(next_weight(state.weight, x), F.lit(0.0)).alias("weight"),
                        (state.sum + state.weight).alias("sum"))

    def find(wanted: Column) -> Callable[[Column, Column], Column]:
        return lambda state, x: F.struct(
            F.coalesce(next_weight(state.weight, x), F.lit(0.0)).alias("weight"),
            (state.sum + state.weight).alias("sum"),
            F.when(state.sum < wanted, x).otherwise(state.found).alias("found"))

    return _let(F.sequence(low, high), lambda span: _let(
        F.aggregate(span, start(), add, lambda state: state.sum) * chance,
        lambda wanted: F.aggregate(span, start(found=F.element_at(span, 1)), find(wanted), lambda state: state.found)))


def _chance(*of: Column) -> Column:
    """A number between 0 and 1 that the arguments alone decide."""
    return (F.pmod(F.xxhash64(*of), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def deal_blocks(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` to 2**depth shards: ``source`` and ``ends``, where each shard's run of blocks ends."""
    sources = sources.select("source", "blocks")
    nodes = (sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("quotas"))
             .select(F.lit(0).alias("node"), "quotas"))
    for level in range(depth):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda sum_, quota: sum_ + quota.blocks)

        def draw(state: Column, quota: Column) -> Column:
            drawn = _hypergeometric(quota.blocks, state.total, state.draws,
                                    _chance(F.lit(seed), F.lit(level), F.col("node"), F.size(state.drawn)))
            return _let(drawn, lambda n: F.struct(
                (state.total - quota.blocks).alias("total"), (state.draws - n).alias("draws"),
                F.concat(state.drawn, F.array(n)).alias("drawn")))

        start = F.struct(F.col("total"), F.floor(F.col("total") / 2).alias("draws"),
                         F.array().cast("array<bigint>").alias("drawn"))
        halves = nodes.withColumn("total", total).withColumn(
            "drawn", F.aggregate("quotas", start, draw, lambda state: state.drawn))
        left = F.zip_with("quotas", "drawn", lambda quota, n: F.struct(quota.source.alias("source"), n.alias("blocks")))
        right = F.zip_with("quotas", "drawn", lambda quota, n: F.struct(
            quota.source.alias("source"), (quota.blocks - n).alias("blocks")))
        sides = [F.struct((F.col("node") * 2 + side).alias("node"), quotas.alias("quotas"))
                 for side, quotas in enumerate((left, right))]
        nodes = halves.select(F.explode(F.array(*sides)).alias("half")).select("half.*")
    runs = nodes.select("node", F.inline("quotas"))
    end = F.sum("blocks").over(Window.partitionBy("source").orderBy("node"))
    return (runs.select("source", "node", end.alias("end")).groupBy("source")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("node", "end"))), lambda run: run.end).alias("ends")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = 10_000, depth: int = 5, seed: int = 7) -> DataFrame:
    """Where each document goes in a mix whose sources have the given weights.

    Returns one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source, see ``source_targets``) and ``copies``, an array with
    the ``shard`` (of 2**depth) and the ``place`` within it of each copy that the
    mix takes: none, one, or up to ``most``.  A source's words taken differ from
    its target by half a document at most.  The same input and seed give the same
    mix.  A document of no words is never taken, NULL is a source of its own,
    repeated rows are documents of their own, and an empty table gives an empty
    result.  Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    sized = documents.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    # A random order of each source's documents, as running totals of words over all sources.
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    laid = running_totals(sized.withColumn("shuffled", shuffled),
                          [F.asc_nulls_last("source"), F.asc("shuffled"), F.asc("doc_id")], ["size"])
    sources = source_targets(laid.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    before = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    sources = (sources.withColumn("blocks", F.ceil(F.col("target") / block_words))
               .withColumn("source_start", F.coalesce(F.sum("source_size").over(before), F.lit(0))))
    dealt = deal_blocks(sources, depth, seed).withColumnRenamed("source", "dealt_source")
    sources = (sources.join(dealt, F.col("source").eqNullSafe(F.col("dealt_source")))
               .drop("dealt_source", "blocks").withColumnRenamed("source", "of_source"))

    start = F.col("_run_size") - F.col("size") - F.col("source_start")
    places = F.array(*[start + F.col("source_size") * copy for copy in range(most)])
    taken = F.filter(places, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 < F.col("target")))
    copies = F.transform(taken, lambda at, copy: F.struct(
        F.size(F.filter("ends", lambda end: end <= F.floor(at / block_words))).alias("shard"),
        F.xxhash64(F.lit(seed), "doc_id", copy).alias("place")))
    return (laid.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target", copies.alias("copies")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("copies")).alias("taken"), "copies")
