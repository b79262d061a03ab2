"""Product and discount reports.

Category and sub-category come from the product dimension (each product's
greatest non-null value over its lines), not from the individual line; see
``rollup_by_product_attribute`` for how that avoids joining lines to it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import as_decimal, mean_r2, pct, r2
from salesmart.functions.reference_sql import mean2 as mean2s
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.functions.rollups import rollup_by_product_attribute, sales_profit


def category_profitability(lines: DataFrame) -> DataFrame:
    g = rollup_by_product_attribute(lines, "category", sales_profit())
    return (g.select("category", r2("sales").alias("total_sales"), r2("profit").alias("total_profit"),
                     pct("profit", "sales").alias("margin_pct"))
             .orderBy(F.desc_nulls_last("margin_pct"), F.asc_nulls_first("category")))


def worst_subcategories(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n sub-categories with the lowest rounded margin (NULL margins lowest)."""
    g = rollup_by_product_attribute(lines, "sub_category", sales_profit())
    return (g.select("sub_category", r2("sales").alias("total_sales"), r2("profit").alias("total_profit"),
                     pct("profit", "sales").alias("margin_pct"))
             .orderBy(F.asc_nulls_first("margin_pct"), F.asc_nulls_first("sub_category"))
             .limit(n))


def category_profit_rank(lines: DataFrame) -> DataFrame:
    """Categories ranked by their rounded total profit; equal rounded values tie."""
    g = rollup_by_product_attribute(lines, "category", {"profit": F.sum("profit")})
    g = g.select("category", r2("profit").alias("total_profit"))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_profit"))).cast("bigint")
    return g.withColumn("profit_rank", rank).orderBy("profit_rank", F.asc_nulls_first("category"))


def category_avg_discount(lines: DataFrame) -> DataFrame:
    """Unweighted mean line discount per category, as a fraction."""
    g = rollup_by_product_attribute(lines, "category",
                                    {"d_sum": F.sum("discount"), "d_n": F.count("discount")})
    return (g.select("category", mean_r2("d_sum", "d_n").alias("avg_discount"))
             .orderBy(F.desc_nulls_last("avg_discount"), F.asc_nulls_first("category")))


def discount_impact(lines: DataFrame) -> DataFrame:
    """Mean line profit and line count per discount rounded to 2 places."""
    g = lines.groupBy(r2("discount").alias("discount_level")).agg(
        F.sum("profit").alias("p_sum"), F.count("profit").alias("p_n"),
        F.count(F.lit(1)).alias("n"))
    return (g.select("discount_level", mean_r2("p_sum", "p_n").alias("avg_profit"),
                     F.col("n").cast("bigint").alias("transaction_count"))
             .orderBy(F.asc_nulls_first("discount_level")))


DISCOUNT_BANDS = ("none", "low", "medium", "high")


def discount_band(edges=(Decimal("0"), Decimal("0.2"), Decimal("0.4"))):
    """Band of a line's discount: none <= e0 < low <= e1 < medium <= e2 < high; NULL stays NULL."""
    e0, e1, e2 = (as_decimal(e) for e in edges)
    d = F.col("discount")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
             .when(d <= F.lit(e0), "none")
             .when(d <= F.lit(e1), "low")
             .when(d <= F.lit(e2), "medium")
             .otherwise("high"))


def profit_by_discount_range(lines: DataFrame, edges=(Decimal("0"), Decimal("0.2"), Decimal("0.4"))) -> DataFrame:
    """Margin leakage by discount band."""
    g = lines.groupBy(discount_band(edges).alias("discount_range")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    order = F.array_position(F.array(*[F.lit(b) for b in DISCOUNT_BANDS]), F.col("discount_range"))
    return (g.select("discount_range", F.col("n").cast("bigint").alias("transaction_count"),
                     r2("s").alias("total_sales"), r2("p").alias("total_profit"),
                     pct("p", "s").alias("margin_pct"))
             .orderBy(F.asc_nulls_first(order)))


def discount_cap_simulation(lines: DataFrame, cap=Decimal("0.2")) -> DataFrame:
    """Revenue and margin per category had no discount exceeded ``cap``, units sold staying the same.

    A line with a higher discount is sold at its list price less the cap instead.  Nothing is known of the list price of
    a line without sales or given away (discount 1), so it stays as it is.  Lines are summed by discount
    before they are repriced, so the sums stay exact up to that point.
    """
    cap, d = as_decimal(cap), F.col("discount")
    repriced = F.coalesce((d > F.lit(cap)) & (d < 1), F.lit(False))
    g = rollup_by_product_attribute(lines, "category", {
        **sales_profit(), "n": F.count_if(repriced & F.col("sales").isNotNull())}, by=["discount"])
    gain = F.when(repriced, F.col("sales").cast("double") * (d.cast("double") - float(cap)) / (1 - d.cast("double")))
    g = g.groupBy("category").agg(F.sum("n").alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"),
                                  F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"))
    margin = 100 * (F.col("p").cast("double") + F.col("gain")) / F.nullif(F.col("s").cast("double") + F.col("gain"), F.lit(0.0))
    return (g.select("category", F.col("n").cast("bigint").alias("repriced_line_count"), r2("s").alias("total_sales"),
                     r2("p").alias("total_profit"), F.col("gain").alias("revenue_gain"), margin.alias("simulated_margin_pct"))
             .orderBy(F.asc_nulls_first("category")))


def discount_response(lines: DataFrame) -> DataFrame:
    """How many more units customers take at a higher discount, per category, in terms of log units.

    Discounts and log quantities are compared within each product, so dear and cheap products do not blur the slope.
    ``response`` is the slope of log quantity on discount, ``std_error`` its standard error.  Everything comes from
    central sums per product, one partial aggregation over the lines.
    """
    used = F.col("discount").isNotNull() & (F.col("quantity") > 0)
    x = F.when(used, F.col("discount").cast("double"))
    y = F.when(used, F.log(F.col("quantity").cast("double")))
    per_product = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.max("category").alias("category"), F.count(x).alias("n"), F.min(x).alias("least"), F.max(x).alias("most"),
                        F.regr_sxx(y, x).alias("xx"), F.regr_sxy(y, x).alias("xy"), F.regr_syy(y, x).alias("yy")))
    varies = F.col("most") > F.col("least")
    g = per_product.filter("n > 0").groupBy("category").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("p"), F.sum(F.when(varies, F.col("xx"))).alias("xx"),
        F.sum(F.when(varies, F.col("xy"))).alias("xy"), F.sum("yy").alias("yy"))
    left_over, free = F.greatest(F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx"), F.lit(0.0)), F.col("n") - F.col("p") - 1
    error = F.when(F.col("xx").isNotNull() & (free >= 1), F.sqrt(left_over / (free * F.col("xx"))))
    return (g.select("category", F.col("n").cast("bigint").alias("line_count"), F.col("p").cast("bigint").alias("product_count"),
                     F.round(F.col("xy") / F.col("xx"), 6).alias("response"), F.round(error, 6).alias("std_error"))
             .orderBy(F.asc_nulls_first("category")))


_BY_CATEGORY = "g AS (SELECT d.{a} AS {a}, sum(l.sales) AS s, sum(l.profit) AS p FROM lines l JOIN products d USING (product_id) GROUP BY d.{a})"

CATEGORY_PROFITABILITY_SQL = with_lines(f"""
WITH {_BY_CATEGORY.format(a='category')}
SELECT category, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, {pcts('p', 's')} AS margin_pct
FROM g ORDER BY margin_pct DESC NULLS LAST, category NULLS FIRST""")

WORST_SUBCATEGORIES_SQL = with_lines(f"""
WITH {_BY_CATEGORY.format(a='sub_category')}
SELECT sub_category, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, {pcts('p', 's')} AS margin_pct
FROM g ORDER BY margin_pct ASC NULLS FIRST, sub_category ASC NULLS FIRST LIMIT 5""")

CATEGORY_PROFIT_RANK_SQL = with_lines(f"""
WITH {_BY_CATEGORY.format(a='category')}, v AS (SELECT category, {r2s('p')} AS total_profit FROM g)
SELECT category, total_profit, rank() OVER (ORDER BY total_profit DESC NULLS LAST)::BIGINT AS profit_rank
FROM v ORDER BY profit_rank, category NULLS FIRST""")

CATEGORY_AVG_DISCOUNT_SQL = with_lines(f"""
WITH g AS (
    SELECT d.category, sum(l.discount) AS ds, count(l.discount) AS dn
    FROM lines l JOIN products d USING (product_id) GROUP BY d.category
)
SELECT category, {mean2s('ds', 'dn')} AS avg_discount FROM g
ORDER BY avg_discount DESC NULLS LAST, category NULLS FIRST""")

DISCOUNT_IMPACT_SQL = with_lines(f"""
WITH g AS (
    SELECT {r2s('discount')} AS discount_level, sum(profit) AS ps, count(profit) AS pn, count(*) AS n
    FROM lines GROUP BY 1
)
SELECT discount_level, {mean2s('ps', 'pn')} AS avg_profit, n::BIGINT AS transaction_count
FROM g ORDER BY discount_level NULLS FIRST""")

PROFIT_BY_DISCOUNT_RANGE_SQL = with_lines(f"""
WITH b AS (
    SELECT CASE WHEN discount IS NULL THEN NULL WHEN discount <= 0 THEN 'none'
                WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.4 THEN 'medium' ELSE 'high' END AS discount_range,
           sales, profit
    FROM lines
)
SELECT discount_range, count(*)::BIGINT AS transaction_count, {r2s('sum(sales)')} AS total_sales,
       {r2s('sum(profit)')} AS total_profit, {pcts('sum(profit)', 'sum(sales)')} AS margin_pct
FROM b GROUP BY discount_range
ORDER BY list_position(['none', 'low', 'medium', 'high'], discount_range) NULLS FIRST""")

DISCOUNT_CAP_SIMULATION_SQL = with_lines(f"""
WITH g AS (
    SELECT d.category, count(*) FILTER (WHERE sales IS NOT NULL AND discount > 0.2 AND discount < 1) AS n, sum(sales) AS s, sum(profit) AS p,
           coalesce(sum(CASE WHEN discount > 0.2 AND discount < 1
                             THEN sales::DOUBLE * 0.8 / (1 - discount::DOUBLE) - sales::DOUBLE END), 0) AS gain
    FROM lines l JOIN products d USING (product_id) GROUP BY d.category
)
SELECT category, n::BIGINT AS repriced_line_count, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, gain AS revenue_gain,
       100 * (p::DOUBLE + gain) / nullif(s::DOUBLE + gain, 0) AS simulated_margin_pct
FROM g ORDER BY category NULLS FIRST""")

DISCOUNT_RESPONSE_SQL = with_lines("""
WITH used AS (
    SELECT product_id, d.category, discount::DOUBLE - avg(discount::DOUBLE) OVER p AS x, ln(quantity) - avg(ln(quantity)) OVER p AS y,
           max(discount) OVER p > min(discount) OVER p AS varies
    FROM lines l JOIN products d USING (product_id) WHERE discount IS NOT NULL AND quantity > 0 WINDOW p AS (PARTITION BY product_id)
),
b AS (
    SELECT category, CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS b, sum(x * x) AS xx, count(*) AS n, count(DISTINCT product_id) AS p
    FROM used GROUP BY category
),
e AS (SELECT b.category, sum((y - b * x) ** 2) AS ee FROM used u JOIN b ON b.category IS NOT DISTINCT FROM u.category GROUP BY b.category)
SELECT b.category, n::BIGINT AS line_count, p::BIGINT AS product_count, round(b, 6) AS response,
       CASE WHEN b IS NOT NULL AND n - p - 1 >= 1 THEN round(sqrt(ee / ((n - p - 1) * xx)), 6) END AS std_error
FROM b JOIN e ON b.category IS NOT DISTINCT FROM e.category ORDER BY b.category NULLS FIRST""")
