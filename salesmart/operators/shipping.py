"""Shipping report: how long current lines take from order to shipment, per ship mode.

The fact table parses both dates of a line; this report puts the ship date to
use.  Lead time is whole days from the order date to the ship date.  Lines
without a valid ship date are counted but carry no lead time, so the dated
count shows how much of each mode the lead-time figures rest on.  A ship date
before the order date gives a negative lead time and is kept: it shows up in
``min_days_to_ship`` as the data defect it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_mdy
from salesmart.functions.measures import mean_r2, r2
from salesmart.functions.reference_sql import mean2 as mean2s
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines


def ship_lead_time(lines: DataFrame) -> DataFrame:
    """Per ship mode: lines, lines with a valid ship date, sales and the mean, least and greatest lead time."""
    days = F.datediff(parse_mdy("ship_date"), F.col("order_dt"))
    g = lines.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("n"), F.count(days).alias("n_dated"), F.sum("sales").alias("s"),
        F.sum(days).alias("d_sum"), F.min(days).alias("d_min"), F.max(days).alias("d_max"))
    return (g.select("ship_mode", F.col("n").cast("bigint").alias("line_count"),
                     F.col("n_dated").cast("bigint").alias("dated_line_count"),
                     r2("s").alias("total_sales"),
                     mean_r2("d_sum", "n_dated").alias("avg_days_to_ship"),
                     F.col("d_min").cast("bigint").alias("min_days_to_ship"),
                     F.col("d_max").cast("bigint").alias("max_days_to_ship"))
             .orderBy(F.asc_nulls_first("ship_mode")))


_SHIP_DT = ("CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
            "THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END")

SHIP_LEAD_TIME_SQL = with_lines(f"""
WITH t AS (SELECT ship_mode, sales, ({_SHIP_DT} - order_dt)::BIGINT AS days FROM lines)
SELECT ship_mode, count(*)::BIGINT AS line_count, count(days)::BIGINT AS dated_line_count,
       {r2s('sum(sales)')} AS total_sales, {mean2s('sum(days)', 'count(days)')} AS avg_days_to_ship,
       min(days) AS min_days_to_ship, max(days) AS max_days_to_ship
FROM t GROUP BY ship_mode ORDER BY ship_mode NULLS FIRST""")
