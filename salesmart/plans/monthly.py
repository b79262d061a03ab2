"""Monthly revenue kept current as drops arrive, by applying deltas.

Each row_id whose new delivery is later than the stored one adds its new values to its (new) order month and
withdraws its old values from its (old) order month.  Only those months change; the rest of the small
monthly table is carried over.  The table is written with the fact table's version and becomes visible with the
same commit, so the two never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import month_key
from salesmart.functions.measures import r2
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines
from salesmart.plans import versioned
from salesmart.plans.fact_store import Derived, upsert_drops

MONTHLY_STATE_SCHEMA = T.StructType([
    T.StructField("order_month", T.StringType()),
    T.StructField("sales", T.DecimalType(38, 4)),
    T.StructField("profit", T.DecimalType(38, 4)),
    T.StructField("line_count", T.LongType()),
    T.StructField("sales_count", T.LongType()),
    T.StructField("profit_count", T.LongType()),
])
_STATE_COLUMNS = [f.name for f in MONTHLY_STATE_SCHEMA.fields]
_ADDITIVE = _STATE_COLUMNS[1:]


def _contribution(rows: DataFrame) -> DataFrame:
    """What fact rows with a valid order date add to their month, or take from it (``sign``)."""
    s = F.col("sign")
    return (rows.filter(F.col("order_date").isNotNull())
                .select(month_key("order_date").alias("order_month"),
                        (F.coalesce(F.col("sales"), F.lit(0)) * s).cast("decimal(38,4)").alias("sales"),
                        (F.coalesce(F.col("profit"), F.lit(0)) * s).cast("decimal(38,4)").alias("profit"),
                        s.cast("bigint").alias("line_count"),
                        (F.col("sales").isNotNull().cast("bigint") * s).alias("sales_count"),
                        (F.col("profit").isNotNull().cast("bigint") * s).alias("profit_count")))


def changed_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that a merge brings in (``sign`` 1) and those they replace (``sign`` -1).

    Only stored rows whose row_id is delivered again take part, and all of a row_id meet in one sort.
    """
    columns = ["row_id", "loaded_at", "order_date", "sales", "profit"]
    again = stored.select(*columns).join(new.select("row_id"), "row_id", "left_semi")
    rows = again.withColumn("is_new", F.lit(False)).unionByName(new.select(*columns).withColumn("is_new", F.lit(True)))
    latest_first = Window.partitionBy("row_id").orderBy(F.desc("loaded_at"), "is_new")
    wins = F.row_number().over(latest_first) == 1
    return (rows.withColumn("wins", wins).filter(F.col("wins") == F.col("is_new"))
                .withColumn("sign", F.when(F.col("wins"), 1).otherwise(-1)))


def monthly_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals as of the last commit."""
    return versioned.stored_table(spark, root, "months", MONTHLY_STATE_SCHEMA)


def monthly_totals(spark: SparkSession, root: str) -> Derived:
    """The monthly totals at ``root``, as a table to derive in each merge of deliveries."""

    def derive(stored: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
        months = (monthly_state(spark, root).unionByName(_contribution(changed_rows(stored, new)))
                  .groupBy("order_month").agg(*[F.sum(c).alias(c) for c in _ADDITIVE])
                  .filter(F.col("line_count") > 0)
                  .select(*[F.col(c).cast(MONTHLY_STATE_SCHEMA[c].dataType) for c in _STATE_COLUMNS]))
        return {"months": months.coalesce(1)}

    return derive


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """``order_month, monthly_sales, monthly_profit, line_count`` of the current state."""
    return (monthly_state(spark, root)
            .select("order_month",
                    r2(F.when(F.col("sales_count") > 0, F.col("sales"))).alias("monthly_sales"),
                    r2(F.when(F.col("profit_count") > 0, F.col("profit"))).alias("monthly_profit"),
                    F.col("line_count").cast("bigint").alias("line_count"))
            .orderBy("order_month"))


def incremental_monthly_revenue(raw: DataFrame, root: str, n_batches: int = 1) -> DataFrame:
    """Apply pending drops to the fact table and the monthly totals; returns the monthly report.

    Drops already applied are skipped, so a rerun after a stop resumes at the first unapplied drop.
    """
    spark = raw.sparkSession
    upsert_drops(raw, root, n_batches, monthly_totals(spark, root))
    return monthly_report(spark, root)


INCREMENTAL_MONTHLY_REVENUE_SQL = with_lines(f"""
SELECT order_month, {r2s('sum(sales)')} AS monthly_sales, {r2s('sum(profit)')} AS monthly_profit,
       count(*)::BIGINT AS line_count
FROM lines GROUP BY order_month ORDER BY order_month""")

STREAM_MONTHLY_REVENUE_SQL = with_lines(f"""
SELECT order_month, {r2s('sum(sales)')} AS monthly_sales FROM lines GROUP BY order_month ORDER BY order_month""")
