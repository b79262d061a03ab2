"""Low-cost estimates for dashboards: distinct customers and order-value quantiles.

Both use Spark's mergeable sketches, so the work is one partial aggregation
per partition and a small merge: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles (its
answers are always values that occur in the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_monthly_active_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer ids per order month (relative std. error ``rsd``)."""
    return (lines.groupBy("order_month")
                 .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
                 .orderBy("order_month"))


def order_values(lines: DataFrame) -> DataFrame:
    """Exact value (sum of sales) of each order with a non-null id and at least one non-null sale."""
    return (lines.filter(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.sum("sales").alias("order_value"))
                 .filter(F.col("order_value").isNotNull()))


def approx_order_value_quantiles(lines: DataFrame, quantiles: Sequence[float] = QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Order value at each quantile; rank error at most about n / ``accuracy``."""
    qs = [float(q) for q in quantiles]
    est = order_values(lines).agg(
        F.percentile_approx("order_value", qs, accuracy).alias("values"))
    return (est.select(F.posexplode("values").alias("i", "order_value"))
               .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
                       F.col("order_value").cast("decimal(38,4)").alias("order_value"))
               .orderBy("quantile"))
