"""Regional reports.  Region is the line's own sales region, read from the fact.

Ranks and shares are windows over a handful of region rows, computed after the
lines have been partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.functions.rollups import rollup_by_product_attribute, share_of_parent, total_over_all


def _regions(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region").agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))


def _rank_desc(col: str):
    return F.rank().over(Window.orderBy(F.desc_nulls_last(col))).cast("bigint")


def region_revenue(lines: DataFrame) -> DataFrame:
    return (_regions(lines).select("region", r2("s").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("region")))


def region_contribution(lines: DataFrame) -> DataFrame:
    r = _regions(lines).withColumn("all_s", total_over_all("s"))
    return (r.select("region", r2("s").alias("region_sales"),
                     pct("s", "all_s").alias("contribution_pct"))
             .orderBy(F.desc_nulls_last("region_sales"), F.asc_nulls_first("region")))


def region_profit_rank(lines: DataFrame) -> DataFrame:
    r = _regions(lines).withColumn("profit_rank", _rank_desc("p"))
    return (r.select("region", r2("s").alias("total_sales"), r2("p").alias("total_profit"),
                     pct("p", "s").alias("margin_pct"), "profit_rank")
             .orderBy("profit_rank", F.asc_nulls_first("region")))


def region_scorecard(lines: DataFrame) -> DataFrame:
    r = (_regions(lines).withColumn("revenue_rank", _rank_desc("s"))
                        .withColumn("profit_rank", _rank_desc("p")))
    return (r.select("region", r2("s").alias("total_sales"), r2("p").alias("total_profit"),
                     pct("p", "s").alias("margin_pct"), "revenue_rank", "profit_rank")
             .orderBy("revenue_rank", F.asc_nulls_first("region")))


def _region_attribute_share(lines: DataFrame, attribute: str) -> DataFrame:
    g = rollup_by_product_attribute(lines, attribute, {"s": F.sum("sales")}, by=["region"])
    g = g.withColumn("region_s", share_of_parent("s", ["region"]))
    return (g.select("region", attribute, r2("s").alias("total_sales"),
                     pct("s", "region_s").alias("region_contribution_pct"))
             .orderBy(F.asc_nulls_first("region"), F.desc_nulls_last("region_contribution_pct"),
                      F.asc_nulls_first(attribute)))


def region_subcategory_contribution(lines: DataFrame) -> DataFrame:
    """Each sub-category's share of its region's revenue (lines with a product id)."""
    return _region_attribute_share(lines, "sub_category")


def region_category_contribution(lines: DataFrame) -> DataFrame:
    """Each category's share of its region's revenue (lines with a product id)."""
    return _region_attribute_share(lines, "category")


def top_region(lines: DataFrame) -> DataFrame:
    """Leader per metric (revenue, profit, margin) on rounded values, ties kept."""
    r = _regions(lines).select("region", r2("s").alias("revenue"), r2("p").alias("profit"),
                               pct("p", "s").alias("margin"))
    long = r.select("region", F.stack(F.lit(3),
                                      F.lit("revenue"), "revenue",
                                      F.lit("profit"), "profit",
                                      F.lit("margin"), "margin").alias("metric", "value"))
    best = F.max("value").over(Window.partitionBy("metric"))
    return (long.withColumn("best", best)
                .filter(F.col("value") == F.col("best"))
                .select("metric", "region", "value")
                .orderBy("metric", F.asc_nulls_first("region")))



_REGIONS = "r AS (SELECT region, sum(sales) AS s, sum(profit) AS p FROM lines GROUP BY region)"

REGION_REVENUE_SQL = with_lines(f"""
SELECT region, {r2s('sum(sales)')} AS revenue FROM lines GROUP BY region
ORDER BY revenue DESC NULLS LAST, region NULLS FIRST""")

REGION_CONTRIBUTION_SQL = with_lines(f"""
WITH {_REGIONS}
SELECT region, {r2s('s')} AS region_sales, {pcts('s', 'sum(s) OVER ()')} AS contribution_pct
FROM r ORDER BY region_sales DESC NULLS LAST, region NULLS FIRST""")

REGION_PROFIT_RANK_SQL = with_lines(f"""
WITH {_REGIONS}
SELECT region, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, {pcts('p', 's')} AS margin_pct,
       rank() OVER (ORDER BY p DESC NULLS LAST)::BIGINT AS profit_rank
FROM r ORDER BY profit_rank, region NULLS FIRST""")

REGION_SCORECARD_SQL = with_lines(f"""
WITH {_REGIONS}
SELECT region, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, {pcts('p', 's')} AS margin_pct,
       rank() OVER (ORDER BY s DESC NULLS LAST)::BIGINT AS revenue_rank,
       rank() OVER (ORDER BY p DESC NULLS LAST)::BIGINT AS profit_rank
FROM r ORDER BY revenue_rank, region NULLS FIRST""")


def _region_share_sql(attribute: str) -> str:
    return with_lines(f"""
WITH g AS (
    SELECT l.region, d.{attribute}, sum(l.sales) AS s
    FROM lines l JOIN products d USING (product_id)
    GROUP BY l.region, d.{attribute}
)
SELECT region, {attribute}, {r2s('s')} AS total_sales,
       {pcts('s', 'sum(s) OVER (PARTITION BY region)')} AS region_contribution_pct
FROM g ORDER BY region NULLS FIRST, region_contribution_pct DESC NULLS LAST, {attribute} NULLS FIRST""")


REGION_SUBCATEGORY_CONTRIBUTION_SQL = _region_share_sql("sub_category")
REGION_CATEGORY_CONTRIBUTION_SQL = _region_share_sql("category")

TOP_REGION_SQL = with_lines(f"""
WITH {_REGIONS},
     v AS (
        SELECT region, {r2s('s')} AS revenue, {r2s('p')} AS profit, {pcts('p', 's')} AS margin FROM r
     ),
     long AS (
        SELECT 'revenue' AS metric, region, revenue AS value FROM v
        UNION ALL SELECT 'profit', region, profit FROM v
        UNION ALL SELECT 'margin', region, margin FROM v
     )
SELECT metric, region, value FROM long
WHERE value = (SELECT max(value) FROM long b WHERE b.metric = long.metric)
ORDER BY metric, region NULLS FIRST""")
