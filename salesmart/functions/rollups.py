"""Group-and-share building blocks used by the reports.

``rollup_by_product_attribute`` attributes lines to a product-dimension value
without joining the lines to the dimension: lines are first reduced to one
partial row per (product_id, other keys), which carries both the partial sums
and the partial maximum of the attribute.  The dimension value is the maximum
of those partial maxima per product, so only the small partial table moves
again.  With extra group keys, the per-product value is aggregated from the
partial table, materialised once, and joined back to it.  This is one shuffle of pre-aggregated lines instead of a shuffle join
of every line against the dimension, and a hot product is absorbed by the
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.storage import checkpointed


def rollup_by_product_attribute(lines: DataFrame, attribute: str, partials: Mapping[str, Column],
                                by: Sequence[str] = ()) -> DataFrame:
    """Sum ``partials`` per (product attribute, *by) over lines with a non-null product_id.

    ``partials`` maps output names to additive aggregate expressions (sums and
    counts); they are summed again after the products are grouped.  The
    attribute is the product's greatest non-null value over all its lines.
    """
    by = list(by)
    pre = (lines.filter(F.col("product_id").isNotNull())
                .groupBy("product_id", *by)
                .agg(F.max(attribute).alias("_attr_part"),
                     *[expr.alias(name) for name, expr in partials.items()]))
    if by:
        # The partial table is read twice, so it is materialised once.  The
        # per-product value (one row per product) is joined back rather than
        # taken with a window per product, so a product bought by a large share
        # of customers is not one task: adaptive execution broadcasts this side
        # when it is small and splits the hot product's partition when it is not.
        pre = checkpointed(pre)
        dim = pre.groupBy("product_id").agg(F.max("_attr_part").alias(attribute))
        pre = pre.join(dim, "product_id")
    else:
        pre = pre.withColumnRenamed("_attr_part", attribute)
    return pre.groupBy(attribute, *by).agg(*[F.sum(name).alias(name) for name in partials])


def sales_profit(prefix: str = "") -> dict[str, Column]:
    """Partial sums of sales and profit, named ``<prefix>sales`` and ``<prefix>profit``."""
    return {f"{prefix}sales": F.sum("sales"), f"{prefix}profit": F.sum("profit")}


def share_of_parent(value: str, parent_keys: Sequence[str]) -> Column:
    """The total of ``value`` over the rows sharing ``parent_keys`` (a window on grouped rows)."""
    return F.sum(value).over(Window.partitionBy(*parent_keys))


def total_over_all(value: str) -> Column:
    """The total of ``value`` over all rows; used only on already-grouped, small results."""
    return F.sum(value).over(Window.partitionBy())
