"""Revenue over time: per year and month, growth, running totals, targets, full calendar.

Every window here runs over already-aggregated periods (years or months), a
table of a few hundred rows at most, so a window without a partition key is
harmless; the heavy work is the partial aggregation of lines underneath.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, parse_mdy, utc_date
from salesmart.functions.measures import as_decimal, mean_r2, pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines


def _by_period(lines: DataFrame, period: str) -> DataFrame:
    return lines.groupBy(period).agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))


def yearly_revenue(lines: DataFrame) -> DataFrame:
    return (_by_period(lines, "order_year")
            .select("order_year", r2("s").alias("yearly_revenue")).orderBy("order_year"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    return (_by_period(lines, "order_month")
            .select("order_month", r2("s").alias("monthly_sales")).orderBy("order_month"))


def yearly_performance(lines: DataFrame) -> DataFrame:
    return (_by_period(lines, "order_year")
            .select("order_year", r2("s").alias("yearly_sales"), r2("p").alias("yearly_profit"),
                    pct("p", "s").alias("margin_pct"))
            .orderBy("order_year"))


def mom_growth(lines: DataFrame) -> DataFrame:
    """Growth on the previous month that has lines (gaps are stepped over)."""
    m = _by_period(lines, "order_month")
    prev = F.lag("s").over(Window.orderBy("order_month"))
    return (m.withColumn("s_prev", prev)
             .select("order_month", r2("s").alias("monthly_sales"),
                     pct(F.col("s") - F.col("s_prev"), F.col("s_prev")).alias("mom_growth_pct"))
             .orderBy("order_month"))


def running_revenue(lines: DataFrame) -> DataFrame:
    """Cumulative revenue in month order, never reset; rounded only at the end."""
    m = _by_period(lines, "order_month")
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (m.withColumn("run", F.sum("s").over(w))
             .select("order_month", r2("s").alias("monthly_sales"), r2("run").alias("running_total"))
             .orderBy("order_month"))


def yoy_variance(lines: DataFrame) -> DataFrame:
    """Change on the previous year that has lines: absolute and percent."""
    y = _by_period(lines, "order_year")
    y = y.withColumn("s_prev", F.lag("s").over(Window.orderBy("order_year")))
    diff = F.col("s") - F.col("s_prev")
    return (y.select("order_year", r2("s").alias("yearly_sales"), r2(diff).alias("absolute_variance"),
                     pct(diff, F.col("s_prev")).alias("yoy_growth_pct"))
             .orderBy("order_year"))


def target_vs_actual(lines: DataFrame, growth=Decimal("0.10")) -> DataFrame:
    """Actual revenue against last year's actual times (1 + growth); not compounded."""
    factor = Decimal(1) + as_decimal(growth)
    y = _by_period(lines, "order_year")
    y = y.withColumn("s_prev", F.lag("s").over(Window.orderBy("order_year")))
    target = F.col("s_prev") * F.lit(factor)
    return (y.select("order_year", r2("s").alias("actual_sales"), r2(target).alias("target_sales"),
                     r2(F.col("s") - target).alias("variance"))
             .orderBy("order_year"))


def revenue_volatility(lines: DataFrame) -> DataFrame:
    """How steady month-over-month revenue growth is, per order year.

    Each month's growth is ``mom_growth``'s: against the previous month that
    has lines, as a percentage rounded to 2 places; the first month has none.
    Per year: the months with lines, how many of them have a growth figure,
    and the exact mean (rounded half away from zero), sample standard
    deviation (rounded to 2 places), smallest and largest of those figures.
    The spread is the volatility measure; mean and range put it in context.
    """
    m = _by_period(lines, "order_month")
    prev = F.lag("s").over(Window.orderBy("order_month"))
    g = (m.withColumn("s_prev", prev)
          .select(F.substring("order_month", 1, 4).cast("bigint").alias("order_year"),
                  pct(F.col("s") - F.col("s_prev"), F.col("s_prev")).alias("g")))
    y = g.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("months"), F.count("g").alias("n"), F.sum("g").alias("sg"),
        F.stddev_samp(F.col("g").cast("double")).alias("sd"), F.min("g").alias("lo"), F.max("g").alias("hi"))
    return (y.select("order_year", F.col("months").cast("bigint").alias("month_count"),
                     F.col("n").cast("bigint").alias("growth_month_count"),
                     mean_r2("sg", "n").alias("mean_mom_growth_pct"),
                     F.round("sd", 2).alias("stddev_mom_growth_pct"),
                     F.col("lo").alias("min_mom_growth_pct"), F.col("hi").alias("max_mom_growth_pct"))
             .orderBy("order_year"))


def revenue_restatement(raw: DataFrame, close_days: int = 30) -> DataFrame:
    """Each month's revenue as known when its books closed, next to today's figure.

    A month closes at 00:00 UTC, ``close_days`` days after the first day of the next month.  A delivery is
    in force from its load until the next load of the same row_id.  It counts for the close if it was in force then, and
    for today if nothing came after.  A line that moved to another month since is thus right in both.
    """
    after = F.lead("loaded_at").over(Window.partitionBy("row_id").orderBy("loaded_at"))
    states = (raw.select("row_id", "loaded_at", "order_date", "sales").withColumn("after", after)
              .withColumn("order_dt", parse_mdy("order_date")).filter(F.col("order_dt").isNotNull()))
    closing = F.date_add(F.add_months(F.trunc("order_dt", "month"), 1), close_days)
    known = (utc_date("loaded_at") < closing) & F.coalesce(utc_date("after") >= closing, F.lit(True))
    current = F.col("after").isNull()
    # All states of a line are in one place already, so this step moves nothing.
    lines = states.groupBy("row_id", month_key("order_dt").alias("order_month")).agg(
        F.max(known).alias("known"), F.max(current).alias("current"),
        F.sum(F.when(known, F.col("sales"))).alias("closed"), F.sum(F.when(current, F.col("sales"))).alias("now"))
    months = lines.filter("known OR current").groupBy("order_month").agg(
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"), F.coalesce(F.sum("now"), F.lit(0)).alias("now"),
        F.count_if(~F.col("known")).alias("late"))
    change = F.col("now") - F.col("closed")
    return (months.select("order_month", r2("closed").alias("closed_sales"), r2("now").alias("current_sales"),
                          r2(change).alias("change"), pct(change, "closed").alias("change_pct"),
                          F.col("late").cast("bigint").alias("late_line_count"))
                  .orderBy("order_month"))


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """What changed each year's revenue against the year before: units sold, list prices, discounts, assortment.

    A line's list value is its sales before discount.  Products sold in both years explain the first three parts: had
    only their units changed, then also their list prices, then also their discounts.  The rest of the change comes from
    products that are new or gone, and from lines without quantity, product or list value.
    """
    years = lines.groupBy("order_year").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("now"))
    in_order = Window.orderBy("order_year")
    years = years.select("order_year", "now", F.lag("order_year").over(in_order).alias("year_before"),
                         F.lag("now").over(in_order).alias("before"))
    priced = lines.filter("product_id IS NOT NULL AND quantity IS NOT NULL AND sales IS NOT NULL AND discount < 1")
    per_product = priced.groupBy("product_id", "order_year").agg(
        F.sum("quantity").cast("double").alias("u"), F.sum(F.col("sales").cast("double") / (1 - F.col("discount").cast("double"))).alias("l"),
        F.sum("sales").cast("double").alias("s"))
    # A product has one row a year.
    last = F.lag(F.struct("order_year", "u", "l", "s")).over(Window.partitionBy("product_id").orderBy("order_year"))
    both = (per_product.withColumn("old", last).join(years.select("order_year", "year_before"), "order_year")
            .filter("old.order_year = year_before AND u > 0 AND l > 0 AND old.u > 0 AND old.l > 0"))
    at_old_prices, at_old_discounts = (F.col("old.s") * F.col(c) / F.col(f"old.{c}") for c in ("u", "l"))
    effects = both.groupBy("order_year").agg(
        F.sum(at_old_prices - F.col("old.s")).alias("volume"), F.sum(at_old_discounts - at_old_prices).alias("price"),
        F.sum(F.col("s") - at_old_discounts).alias("discounts"))
    parts = ["volume", "price", "discounts"]
    bridge = years.filter("year_before IS NOT NULL").join(effects, "order_year", "left").na.fill(0.0, parts)
    rest = (F.col("now") - F.col("before")).cast("double") - sum((F.col(part) for part in parts), F.lit(0.0))
    return bridge.select(
        "order_year", r2("before").alias("previous_sales"), F.round("volume", 2).alias("volume_effect"),
        F.round("price", 2).alias("price_effect"), F.round("discounts", 2).alias("discount_effect"),
        F.round(rest, 2).alias("assortment_effect"), r2("now").alias("current_sales")).orderBy("order_year")


def calendar_growth(lines: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last with lines, empty months as 0.

    Month-over-month compares with the calendar month before, year-over-year
    with the same month twelve months earlier (NULL before the first month).
    """
    m = lines.groupBy(F.trunc("order_dt", "month").alias("month_start")).agg(F.sum("sales").alias("s"))
    w = Window.orderBy("month_start")
    last_before_next = F.coalesce(F.add_months(F.lead("month_start").over(w), -1), F.col("month_start"))
    months = F.sequence("month_start", last_before_next, F.expr("INTERVAL 1 MONTH"))
    full = m.withColumn("months", months).select("s", F.posexplode("months").alias("gap", "month_start")).withColumn(
        "s", F.coalesce(F.when(F.col("gap") == 0, F.col("s")), F.lit(0).cast("decimal(38,4)")))
    s1 = F.lag("s", 1).over(w)
    s12 = F.lag("s", 12).over(w)
    run = F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (full.select(F.date_format("month_start", "yyyy-MM").alias("order_month"),
                        r2("s").alias("monthly_sales"),
                        pct(F.col("s") - s1, s1).alias("mom_growth_pct"),
                        pct(F.col("s") - s12, s12).alias("yoy_growth_pct"),
                        r2(run).alias("running_total"))
                .orderBy("order_month"))


YEARLY_REVENUE_SQL = with_lines(f"""
SELECT order_year, {r2s('sum(sales)')} AS yearly_revenue FROM lines GROUP BY order_year ORDER BY order_year""")

MONTHLY_REVENUE_SQL = with_lines(f"""
SELECT order_month, {r2s('sum(sales)')} AS monthly_sales FROM lines GROUP BY order_month ORDER BY order_month""")

YEARLY_PERFORMANCE_SQL = with_lines(f"""
SELECT order_year, {r2s('sum(sales)')} AS yearly_sales, {r2s('sum(profit)')} AS yearly_profit,
       {pcts('sum(profit)', 'sum(sales)')} AS margin_pct
FROM lines GROUP BY order_year ORDER BY order_year""")

MOM_GROWTH_SQL = with_lines(f"""
WITH m AS (SELECT order_month, sum(sales) AS s FROM lines GROUP BY order_month),
     g AS (SELECT *, lag(s) OVER (ORDER BY order_month) AS s_prev FROM m)
SELECT order_month, {r2s('s')} AS monthly_sales, {pcts('s - s_prev', 's_prev')} AS mom_growth_pct
FROM g ORDER BY order_month""")

RUNNING_REVENUE_SQL = with_lines(f"""
WITH m AS (SELECT order_month, sum(sales) AS s FROM lines GROUP BY order_month)
SELECT order_month, {r2s('s')} AS monthly_sales,
       {r2s('sum(s) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS running_total
FROM m ORDER BY order_month""")

YOY_VARIANCE_SQL = with_lines(f"""
WITH y AS (SELECT order_year, sum(sales) AS s FROM lines GROUP BY order_year),
     g AS (SELECT *, lag(s) OVER (ORDER BY order_year) AS s_prev FROM y)
SELECT order_year, {r2s('s')} AS yearly_sales, {r2s('s - s_prev')} AS absolute_variance,
       {pcts('s - s_prev', 's_prev')} AS yoy_growth_pct
FROM g ORDER BY order_year""")

TARGET_VS_ACTUAL_SQL = with_lines(f"""
WITH y AS (SELECT order_year, sum(sales) AS s FROM lines GROUP BY order_year),
     g AS (SELECT *, lag(s) OVER (ORDER BY order_year) * 1.10 AS target FROM y)
SELECT order_year, {r2s('s')} AS actual_sales, {r2s('target')} AS target_sales,
       {r2s('s - target')} AS variance
FROM g ORDER BY order_year""")

CALENDAR_GROWTH_SQL = with_lines(f"""
WITH m AS (SELECT date_trunc('month', order_dt)::DATE AS ms, sum(sales) AS s FROM lines GROUP BY 1),
     cal AS (
        SELECT unnest(generate_series((SELECT min(ms) FROM m), (SELECT max(ms) FROM m), INTERVAL 1 MONTH))::DATE AS ms
     ),
     f AS (SELECT cal.ms, coalesce(m.s, 0) AS s FROM cal LEFT JOIN m USING (ms)),
     g AS (
        SELECT *, lag(s, 1) OVER (ORDER BY ms) AS s1, lag(s, 12) OVER (ORDER BY ms) AS s12,
               sum(s) OVER (ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
        FROM f
     )
SELECT strftime(ms, '%Y-%m') AS order_month, {r2s('s')} AS monthly_sales,
       {pcts('s - s1', 's1')} AS mom_growth_pct, {pcts('s - s12', 's12')} AS yoy_growth_pct,
       {r2s('run')} AS running_total
FROM g ORDER BY order_month""")

REVENUE_RESTATEMENT_SQL = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', d)::DATE AS month FROM (
        SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS d FROM order_lines) WHERE d IS NOT NULL
),
views AS (
    SELECT month, true AS at_close, (month + INTERVAL 1 MONTH + INTERVAL 30 DAY)::TIMESTAMP AS until FROM months
    UNION ALL SELECT month, false, TIMESTAMP '9999-01-01' FROM months
),
seen AS (
    SELECT v.month, v.at_close, l.row_id, arg_max(struct_pack(day := l.order_date, sales := l.sales), l.loaded_at) AS latest
    FROM views v JOIN order_lines l ON l.loaded_at::TIMESTAMP < v.until GROUP BY ALL
),
lines AS (
    SELECT month, at_close, row_id, latest.sales AS sales FROM seen
    WHERE regexp_full_match(latest.day, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
      AND date_trunc('month', try_strptime(latest.day, '%m/%d/%Y')::DATE) = month
),
g AS (
    SELECT month, coalesce(sum(sales) FILTER (WHERE at_close), 0) AS closed, coalesce(sum(sales) FILTER (WHERE NOT at_close), 0) AS now,
           count(*) FILTER (WHERE NOT at_close AND (month, row_id) NOT IN (SELECT (month, row_id) FROM lines WHERE at_close)) AS late
    FROM lines GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS order_month, {r2s('closed')} AS closed_sales, {r2s('now')} AS current_sales,
       {r2s('now - closed')} AS change, {pcts('now - closed', 'closed')} AS change_pct, late::BIGINT AS late_line_count
FROM g ORDER BY order_month"""

REVENUE_BRIDGE_SQL = with_lines(f"""
WITH years AS (
    SELECT order_year, now, lag(order_year) OVER (ORDER BY order_year) AS year_before, lag(now) OVER (ORDER BY order_year) AS before
    FROM (SELECT order_year, coalesce(sum(sales), 0) AS now FROM lines GROUP BY order_year)
),
p AS (
    SELECT product_id, order_year, sum(quantity)::DOUBLE AS u, sum(sales::DOUBLE / (1 - discount::DOUBLE)) AS l, sum(sales)::DOUBLE AS s
    FROM lines WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND sales IS NOT NULL AND discount < 1 GROUP BY ALL
),
e AS (
    SELECT y.order_year, sum(o.s * n.u / o.u - o.s) AS volume, sum(o.s * n.l / o.l - o.s * n.u / o.u) AS price, sum(n.s - o.s * n.l / o.l) AS discounts
    FROM years y JOIN p n ON n.order_year = y.order_year JOIN p o ON o.order_year = y.year_before AND o.product_id = n.product_id
    WHERE n.u > 0 AND n.l > 0 AND o.u > 0 AND o.l > 0 GROUP BY y.order_year
)
SELECT order_year, {r2s('before')} AS previous_sales, round(coalesce(volume, 0), 2) AS volume_effect, round(coalesce(price, 0), 2) AS price_effect,
       round(coalesce(discounts, 0), 2) AS discount_effect,
       round((now - before)::DOUBLE - coalesce(volume + price + discounts, 0), 2) AS assortment_effect, {r2s('now')} AS current_sales
FROM years LEFT JOIN e USING (order_year) WHERE year_before IS NOT NULL ORDER BY order_year""")
