"""Many slices at once: the dashboard's precomputed cube, and all its grouped reports for one slice."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.operators.overview import slice_lines
from salesmart.plans.model import with_dimension_values
from salesmart.plans.storage import checkpointed

#: What a dashboard can filter by, and the cube's flag for each.
DIMENSIONS = {"order_year": "by_year", "region": "by_region", "category": "by_category", "segment": "by_segment"}


def _slice_columns(rows: DataFrame) -> list[Column]:
    """The slice of a row for every subset of the dimensions, with the others NULL."""
    def slice_of(subset: tuple[str, ...]) -> Column:
        return F.struct(*[F.lit(name in subset).alias(flag) for name, flag in DIMENSIONS.items()],
                        *[(F.col(name) if name in subset else F.lit(None)).cast(rows.schema[name].dataType).alias(name)
                          for name in DIMENSIONS])

    return [slice_of(subset) for n in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, n)]


def _slices(rows: DataFrame, *kept: str) -> DataFrame:
    """Each row once for each of its slices, and the columns ``kept``."""
    return rows.select(*kept, F.inline(F.array(*_slice_columns(rows))))


def _distinct_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many different ids each slice has.

    All slices of an id are found where the id lives, so an id counts once per slice there, and only the counts of
    the few slices travel on.  A task holds the slices of one id at a time, not those of all its ids.
    """
    cells = rows.filter(F.col(key).isNotNull()).select(key, *DIMENSIONS).distinct().repartition(key)
    found = cells.groupBy(key).agg(F.array(*map(F.collect_set, _slice_columns(cells))).alias("slices"))
    return (found.select(F.inline(F.flatten("slices"))).groupBy(*DIMENSIONS.values(), *DIMENSIONS)
            .agg(F.count(F.lit(1)).alias(name)))


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Headline measures of every slice by year, region, category and segment.

    One row for each of the 16 subsets of these attributes and each combination of values on lines, NULL being a
    value.  The flags ``by_year`` ... ``by_segment`` tell which attributes belong to the subset.  Order and
    customer counts are exact.  Lines are summed to the cells of the finest subset before they are copied into slices.
    """
    cells = checkpointed(
        with_dimension_values(lines, "category", "segment").groupBy("order_id", "customer_id", *DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("profit") < 0).alias("loss_count"),
             F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    sums = ["line_count", "loss_count", "sales", "profit"]
    slices = [*DIMENSIONS.values(), *DIMENSIONS]
    finest = cells.groupBy(*DIMENSIONS).agg(*[F.sum(name).alias(name) for name in sums])
    parts = (_slices(finest, *sums).groupBy(*slices).agg(*[F.sum(name).alias(name) for name in sums])
             .unionByName(_distinct_ids(cells, "order_id", "order_count"), allowMissingColumns=True)
             .unionByName(_distinct_ids(cells, "customer_id", "customer_count"), allowMissingColumns=True))
    counts = ["line_count", "loss_count", "order_count", "customer_count"]
    return (parts.groupBy(*slices).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts],
                                       F.sum("sales").alias("s"), F.sum("profit").alias("p"))
            .select(*slices, *counts, r2("s").alias("total_revenue"), r2("p").alias("total_profit"),
                    pct("p", "s").alias("margin_pct")))


#: The grouped reports of the dashboard, and the column that each groups by.
REPORTS = {"month": "order_month", "region": "region", "category": "category", "sub_category": "sub_category",
           "segment": "segment", "customer": "customer_id"}

#: Reports that leave out lines without this id.
_NEEDS = {"category": "product_id", "sub_category": "product_id", "segment": "customer_id", "customer": "customer_id"}


def filtered_report_pack(lines: DataFrame, **filters) -> DataFrame:
    """Sales, profit, margin and share of every member of each grouped report, over the lines passing ``filters``.

    One row per ``report`` (month, region, category, sub_category, segment, customer) and ``member``, NULL included.
    Members are those of the unfiltered dimensions.  Filters are those of ``slice_lines``.
    """
    attributes = ("category", "sub_category", "segment")
    kept = slice_lines(lines, grouped_by=attributes, **filters)
    if all(values is None for values in filters.values()):
        kept = with_dimension_values(lines, *attributes)
    # Without the customers first: few rows are left of those for the other reports.
    has_product, has_customer = F.col("product_id").isNotNull(), F.col("customer_id").isNotNull()
    cells = checkpointed(
        kept.withColumns({"has_product_id": has_product, "has_customer_id": has_customer})
        .groupBy("has_product_id", "has_customer_id", *REPORTS.values())
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    small = cells.groupBy("has_product_id", "has_customer_id", *[c for c in REPORTS.values() if c != "customer_id"]).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))

    def members(rows: DataFrame, *reports: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(report).alias("report"), F.col(REPORTS[report]).alias("member"),
                                     (F.col(f"has_{_NEEDS[report]}") if report in _NEEDS else F.lit(True)).alias("counts"))
                            for report in reports])
        return (rows.select("sales", "profit", F.inline(entries)).filter("counts").groupBy("report", "member")
                    .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")))

    found = members(small, *[report for report in REPORTS if report != "customer"]).unionByName(members(cells, "customer"))
    totals = found.groupBy("report").agg(F.sum("s").alias("all_s"))
    return (found.join(F.broadcast(totals), "report")
            .select("report", "member", r2("s").alias("total_sales"), r2("p").alias("total_profit"),
                    pct("p", "s").alias("margin_pct"), pct("s", "all_s").alias("contribution_pct")))


_WITH_ATTRIBUTES = """
customers AS (SELECT customer_id, max(segment) AS segment FROM lines GROUP BY customer_id),
sold AS (
    SELECT l.* EXCLUDE (category, sub_category, segment), p.category, p.sub_category,
           CASE WHEN l.customer_id IS NOT NULL THEN c.segment END AS segment
    FROM lines l LEFT JOIN products p USING (product_id) LEFT JOIN customers c ON c.customer_id = l.customer_id
)"""

DASHBOARD_CUBE_SQL = with_lines(f"""
WITH {_WITH_ATTRIBUTES.strip()}
SELECT grouping(order_year) = 0 AS by_year, grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category,
       grouping(segment) = 0 AS by_segment, order_year, region, category, segment, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE profit < 0)::BIGINT AS loss_count, count(DISTINCT order_id)::BIGINT AS order_count,
       count(DISTINCT customer_id)::BIGINT AS customer_count, {r2s('sum(sales)')} AS total_revenue,
       {r2s('sum(profit)')} AS total_profit, {pcts('sum(profit)', 'sum(sales)')} AS margin_pct
FROM sold GROUP BY CUBE (order_year, region, category, segment)""")

FILTERED_REPORT_PACK_SQL = with_lines(f"""
WITH {_WITH_ATTRIBUTES.strip()},
members AS (
    {" UNION ALL ".join(f"SELECT '{report}' AS report, {column} AS member, sales, profit FROM sold WHERE region = 'West'"
                        + (f" AND {_NEEDS[report]} IS NOT NULL" if report in _NEEDS else "") for report, column in REPORTS.items())}
),
g AS (SELECT report, member, sum(sales) AS s, sum(profit) AS p FROM members GROUP BY report, member),
t AS (SELECT *, sum(s) OVER (PARTITION BY report) AS all_s FROM g)
SELECT report, member, {r2s('s')} AS total_sales, {r2s('p')} AS total_profit, {pcts('p', 's')} AS margin_pct,
       {pcts('s', 'all_s')} AS contribution_pct
FROM t""")
