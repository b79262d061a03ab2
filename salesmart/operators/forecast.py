"""Monthly revenue of the coming year, forecast from the years before, with a backtest on the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import r2
from salesmart.plans.storage import checkpointed

#: How much each year counts next to the one after it, when the months' shares of a year are learned.
FADING = 0.5

#: Bounds of the yearly growth that is carried on, and the part of it that is expected to last.
GROWTH, LASTING = (0.5, 2.0), 0.5


def monthly_history(lines: DataFrame) -> DataFrame:
    """``month`` (its first day), ``i`` (from 1) and exact ``sales`` of every calendar month from first to last, 0 without sales."""
    months = lines.groupBy(F.trunc("order_dt", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row a month from here on.
    return every.join(months, "month", "left").select(
        "month", F.row_number().over(Window.orderBy("month")).alias("i"), F.coalesce("sales", F.lit(0)).alias("sales"))


def year_ahead(history: DataFrame, until: DataFrame) -> DataFrame:
    """Forecasts for the 12 months after ``last_i``, from months up to it alone: ``last_i``, ``i`` and ``forecast_sales``.

    ``until`` has one row per forecast, with ``last_i``.  The year's total is that of the last 12 months, grown on by a
    part of the growth seen before; each month gets the share of a year that it had, recent years counting more.
    With less than a year of history every month gets the mean, and without any 0.
    """
    past = (until.join(history, history["i"] <= until["last_i"], "left")
            .withColumn("age", F.floor((F.col("last_i") - F.col("i")) / 12))
            .withColumn("season", F.pmod(F.col("i") - F.col("last_i") - 1, F.lit(12)))
            .withColumn("sales", F.col("sales").cast("double")))
    # A year that history only covers in part says nothing about shares or growth.
    whole = F.col("last_i") >= (F.col("age") + 1) * 12
    weight = F.when(whole, F.pow(F.lit(FADING), F.col("age")))

    def total(age: int):
        return F.sum(F.when(whole & (F.col("age") == age), F.col("sales")))

    years = past.groupBy("last_i").agg(total(0).alias("last_year"), total(1).alias("year_before"),
                                       F.sum(weight * F.col("sales")).alias("weighed"), F.avg("sales").alias("mean"))
    seasons = past.groupBy("last_i", "season").agg(F.sum(weight * F.col("sales")).alias("of_month"))
    growth = F.greatest(F.lit(GROWTH[0]), F.least(F.lit(GROWTH[1]), F.coalesce(
        F.col("last_year") / F.nullif("year_before", F.lit(0.0)), F.lit(1.0))))
    share = F.col("of_month") / F.nullif("weighed", F.lit(0.0))
    ahead = years.withColumn("season", F.explode(F.sequence(F.lit(0), F.lit(11)))).join(seasons, ["last_i", "season"], "left")
    forecast = F.coalesce(F.col("last_year") * F.pow(growth, F.lit(LASTING)) * share, F.col("mean"), F.lit(0.0))
    return ahead.select("last_i", (F.col("last_i") + F.col("season") + 1).alias("i"),
                        F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"))


def revenue_forecast(lines: DataFrame) -> DataFrame:
    """The last 12 months of history with their forecast (``is_backtest``), and the 12 months after.

    A backtest forecast uses only months before those 12.
    """
    history = checkpointed(monthly_history(lines))
    last = history.agg(F.max("i").alias("n"), F.max("month").alias("last")).filter("n IS NOT NULL")
    until = last.select(F.explode(F.array(F.col("n") - 12, F.col("n"))).alias("last_i"))
    forecasts = year_ahead(history, until).join(F.broadcast(last), F.col("i") >= 1).withColumn("is_backtest", F.col("last_i") < F.col("n"))
    month = F.expr("add_months(last, i - n)")
    return (forecasts.select(month.alias("month"), "is_backtest", "forecast_sales")
            .join(history.select("month", "sales"), "month", "left")
            .select(F.date_format("month", "yyyy-MM").alias("order_month"), "is_backtest",
                    r2("sales").alias("actual_sales"), "forecast_sales").orderBy("order_month"))
