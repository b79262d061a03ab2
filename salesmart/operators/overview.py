"""Headline figures: overall KPIs, loss lines, per-year scorecard, sliced KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.plans.model import with_dimension_values


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One row: total revenue, total profit and profit margin (ratio of sums)."""
    t = lines.agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    return t.select(r2("s").alias("total_revenue"), r2("p").alias("total_profit"),
                    pct("p", "s").alias("profit_margin_pct"))


def loss_transactions(lines: DataFrame) -> DataFrame:
    """Count, revenue and (negative) total profit of lines with profit < 0."""
    t = lines.filter(F.col("profit") < 0).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    return t.select(F.col("n").cast("bigint").alias("loss_transactions"),
                    r2("s").alias("loss_revenue"), r2("p").alias("total_loss"))


def executive_scorecard(lines: DataFrame) -> DataFrame:
    """Per order year: revenue, profit, margin, growth on the calendar year before, loss-line share.

    Growth compares with exactly the previous calendar year; a year without
    lines before it gives NULL growth.
    """
    y = lines.groupBy("order_year").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("profit") < 0).alias("n_loss"))
    w = Window.orderBy("order_year")
    prev_s = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("s").over(w))
    return (y.withColumn("s_prev", prev_s)
             .select("order_year", r2("s").alias("total_revenue"), r2("p").alias("total_profit"),
                     pct("p", "s").alias("profit_margin_pct"),
                     pct(F.col("s") - F.col("s_prev"), F.col("s_prev")).alias("yoy_growth_pct"),
                     pct("n_loss", "n").alias("loss_transaction_pct"))
             .orderBy("order_year"))


def slice_lines(lines: DataFrame, years: Sequence[int] | None = None,
                regions: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                segments: Sequence[str] | None = None, customer_ids: Sequence[str] | None = None,
                grouped_by: Sequence[str] = ()) -> DataFrame:
    """Lines passing every given filter by exact match (a None filter is not applied).

    Category and segment are those of the product and customer dimensions over all lines.  A report on the slice
    that groups by such attributes names them in ``grouped_by``: they are then settled before lines are
    dropped, so every sale stays in the group it has without filters.
    """
    wanted = {"order_year": years, "region": regions, "category": categories, "segment": segments,
              "customer_id": customer_ids}
    wanted = {name: list(values) for name, values in wanted.items() if values is not None}
    if not wanted:
        return lines
    out = with_dimension_values(lines, *grouped_by, *wanted)
    for name, values in wanted.items():
        out = out.filter(F.col(name).isin(values))
    return out


def filtered_kpi_summary(lines: DataFrame, years=None, regions=None, categories=None,
                         segments=None, customer_ids=None) -> DataFrame:
    """``kpi_summary`` over a slice; with no filters it equals ``kpi_summary``."""
    return kpi_summary(slice_lines(lines, years, regions, categories, segments, customer_ids))


KPI_SUMMARY_SQL = with_lines(f"""
SELECT {r2s('sum(sales)')} AS total_revenue, {r2s('sum(profit)')} AS total_profit,
       {pcts('sum(profit)', 'sum(sales)')} AS profit_margin_pct
FROM lines""")

LOSS_TRANSACTIONS_SQL = with_lines(f"""
SELECT count(*)::BIGINT AS loss_transactions, {r2s('sum(sales)')} AS loss_revenue,
       {r2s('sum(profit)')} AS total_loss
FROM lines WHERE profit < 0""")

EXECUTIVE_SCORECARD_SQL = with_lines(f"""
WITH y AS (
    SELECT order_year, sum(sales) AS s, sum(profit) AS p, count(*) AS n,
           count(*) FILTER (WHERE profit < 0) AS n_loss
    FROM lines GROUP BY order_year
)
SELECT y.order_year, {r2s('y.s')} AS total_revenue, {r2s('y.p')} AS total_profit,
       {pcts('y.p', 'y.s')} AS profit_margin_pct,
       {pcts('y.s - b.s', 'b.s')} AS yoy_growth_pct,
       {pcts('y.n_loss', 'y.n')} AS loss_transaction_pct
FROM y LEFT JOIN y AS b ON b.order_year = y.order_year - 1
ORDER BY y.order_year""")

FILTERED_KPI_SUMMARY_SQL = KPI_SUMMARY_SQL
