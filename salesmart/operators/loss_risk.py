"""Which order lines will lose money: shares of losses learned from past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines that the wider group counts for when a narrower one is judged, so that few lines change little.
PRIOR = 20


def learn_loss_shares(lines: DataFrame) -> DataFrame:
    """The model: expected share of loss-making lines by ``discount`` and ``sub_category``.

    One row per pair seen, one per discount for other sub-categories, and one for new discounts; ``level`` is 2, 1 and 0.
    Each share leans on that of the level above as if that had been seen in ``PRIOR`` lines.  Lines without profit
    are left out.  The model has at most a row for each discount level and sub-category, whatever the number of lines.
    """
    counted = (lines.filter(F.col("profit").isNotNull()).groupBy("discount", "sub_category")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("profit") < 0).alias("losses")))
    whole = counted.agg((F.sum("losses") / F.sum("n")).alias("share")).filter("share IS NOT NULL")
    leaning = (F.col("losses") + PRIOR * F.col("above")) / (F.col("n") + PRIOR)
    by_discount = (counted.groupBy("discount").agg(F.sum("n").alias("n"), F.sum("losses").alias("losses"))
                   .withColumn("above", whole.select("share").scalar()).select("discount", leaning.alias("share")))
    pairs = (counted.alias("c").join(by_discount.withColumnRenamed("share", "above").alias("d"),
                                     F.col("c.discount").eqNullSafe(F.col("d.discount")))
             .select("c.discount", "sub_category", leaning.alias("share")))
    return (whole.withColumn("level", F.lit(0)).unionByName(by_discount.withColumn("level", F.lit(1)), allowMissingColumns=True)
            .unionByName(pairs.withColumn("level", F.lit(2)), allowMissingColumns=True)
            .select("level", F.col("discount").cast("decimal(5,4)").alias("discount"), "sub_category", "share"))


def score_loss_risk(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``row_id`` and ``loss_probability`` of lines by a model of ``learn_loss_shares``; their profit is not looked at."""
    same_discount = F.col("l.discount").eqNullSafe(F.col("m.discount"))
    narrow = model.filter("level = 2").withColumnRenamed("share", "narrow").alias("m")
    wide = model.filter("level = 1").withColumnRenamed("share", "wide").alias("m")
    scored = lines.select("row_id", "discount", "sub_category").alias("l").join(
        narrow, same_discount & F.col("l.sub_category").eqNullSafe(F.col("m.sub_category")), "left").select("l.*", "narrow")
    return (scored.alias("l").join(wide, same_discount, "left")
            .select("l.row_id", F.coalesce("narrow", "wide", model.filter("level = 0").select("share").scalar())
                    .alias("loss_probability")))
