"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.reference_sql import with_lines
from salesmart.plans.storage import checkpointed

#: Products of one order that are paired in one place; larger orders are split by this.
BLOCK = 64


def product_affinity(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, and how much more often than chance.

    ``product_a`` is the smaller id.  ``lift`` compares the orders with both to what their single shares would
    give.  Products in fewer than ``min_orders`` orders are dropped before any pairs are made, since no pair of
    theirs can count.  The products of a very large order are dealt to blocks: each is paired with all others, but
    not in one task.
    """
    baskets = checkpointed(lines.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                           .select("order_id", "product_id").distinct())
    all_orders = baskets.select(F.countDistinct("order_id")).scalar()
    often = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    kept = baskets.join(often, "product_id")
    blocks = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
              .select("order_id", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    kept = kept.join(blocks, "order_id")
    left = kept.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int").alias("block"),
                       F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    right = kept.select("order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                        F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    pairs = (left.join(right, ["order_id", "block"]).filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("order_count"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
             .filter(F.col("order_count") >= min_orders))
    n = F.col("order_count").cast("double")
    return pairs.select(
        "product_a", "product_b", "order_count", (n / F.col("n_a")).alias("confidence_a_to_b"),
        (n / F.col("n_b")).alias("confidence_b_to_a"),
        (n * all_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


PRODUCT_AFFINITY_SQL = with_lines("""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS order_count
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, order_count, order_count / a.n AS confidence_a_to_b, order_count / b.n AS confidence_b_to_a,
       order_count::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b""")
