"""Customer drill-through datasets.

Each takes an optional ``customer_id`` and then reads that customer's sales
alone.  A product's category still reflects every line of the product, not
just that customer's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.functions.rollups import share_of_parent
from salesmart.plans.model import product_attributes


def _only(df: DataFrame, customer_id) -> DataFrame:
    df = df.filter(F.col("customer_id").isNotNull())
    return df if customer_id is None else df.filter(F.col("customer_id") == F.lit(customer_id))


def customer_360_kpis(lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    g = _only(lines, customer_id).groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"), F.sum("sales").alias("s"),
        F.sum("profit").alias("p"), F.countDistinct("order_id").alias("total_orders"))
    return g.select("customer_id", "customer_name", r2("s").alias("total_revenue"),
                    r2("p").alias("total_profit"), pct("p", "s").alias("profit_margin_pct"),
                    F.col("total_orders").cast("bigint").alias("total_orders"))


def customer_360_trend(lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    g = _only(lines, customer_id).groupBy("customer_id", "order_month").agg(F.sum("sales").alias("s"))
    return g.select("customer_id", "order_month", r2("s").alias("monthly_sales"))


def customer_360_orders(lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Lines rolled up to orders, dated by their earliest line."""
    g = (_only(lines, customer_id).filter(F.col("order_id").isNotNull())
         .groupBy("customer_id", "order_id")
         .agg(F.min("order_dt").alias("order_date"), F.sum("sales").alias("s"), F.sum("profit").alias("p")))
    return g.select("customer_id", "order_id", "order_date", r2("s").alias("total_sales"),
                    r2("p").alias("total_profit"), pct("p", "s").alias("margin_pct"))


def customer_360_category_mix(lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Each category's share of a customer's revenue over lines with a product id."""
    bought = _only(lines, customer_id).groupBy("customer_id", "product_id").agg(F.sum("sales").alias("s"))
    g = (bought.join(product_attributes(lines).select("product_id", "category"), "product_id")
               .groupBy("customer_id", "category").agg(F.sum("s").alias("s")))
    g = g.withColumn("cust_s", share_of_parent("s", ["customer_id"]))
    return g.select("customer_id", "category", r2("s").alias("total_sales"),
                    pct("s", "cust_s").alias("contribution_pct"))


CUSTOMER_360_KPIS_SQL = with_lines(f"""
SELECT customer_id, max(customer_name) AS customer_name, {r2s('sum(sales)')} AS total_revenue,
       {r2s('sum(profit)')} AS total_profit, {pcts('sum(profit)', 'sum(sales)')} AS profit_margin_pct,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id""")

CUSTOMER_360_TREND_SQL = with_lines(f"""
SELECT customer_id, order_month, {r2s('sum(sales)')} AS monthly_sales
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, order_month""")

CUSTOMER_360_ORDERS_SQL = with_lines(f"""
SELECT customer_id, order_id, min(order_dt) AS order_date, {r2s('sum(sales)')} AS total_sales,
       {r2s('sum(profit)')} AS total_profit, {pcts('sum(profit)', 'sum(sales)')} AS margin_pct
FROM lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY customer_id, order_id""")

CUSTOMER_360_CATEGORY_MIX_SQL = with_lines(f"""
WITH g AS (
    SELECT l.customer_id, d.category, sum(l.sales) AS s
    FROM lines l JOIN products d USING (product_id)
    WHERE l.customer_id IS NOT NULL GROUP BY l.customer_id, d.category
)
SELECT customer_id, category, {r2s('s')} AS total_sales,
       {pcts('s', 'sum(s) OVER (PARTITION BY customer_id)')} AS contribution_pct
FROM g""")
