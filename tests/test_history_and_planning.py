"""Reports that look back or ahead, on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions.ordering import as_of
from salesmart.operators import baskets
from salesmart.operators.forecast import revenue_forecast
from salesmart.operators.growth import revenue_bridge, revenue_restatement
from salesmart.operators.products import discount_cap_simulation
from salesmart.plans import historical_star, versioned
from salesmart.plans.model import current_lines, repaired_ids
from salesmart.plans.warehouse import KeyCheckError
from salesmart.sources.tables import CUSTOMER_UPDATES_SCHEMA, ORDER_LINES_SCHEMA, PRODUCT_LISTINGS_SCHEMA

from fixtures import T1, T2, _line, order_lines


def rows(df):
    return [tuple(row) for row in df.collect()]


def lines_of(spark, *lines):
    return spark.createDataFrame(list(lines), ORDER_LINES_SCHEMA)


# Dimension history
def day(text):
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [("A", "Ann", "Old", day("2015-01-01")), ("A", "Ann", "New", day("2016-01-15T23:00:00")),
             ("A", "Ann", "Later", day("2016-01-16")), ("B", "Ben", "Corporate", day("2016-02-01")),
             ("B", "Bo", "Consumer", day("2016-02-01")), ("C", None, None, day("2010-01-01"))]
PRODUCTS = [("P1", "Chair", "Furniture", "Chairs", day("2016-01-01")), ("P1", "Chair", "Furniture", "Chairs", day("2016-01-01")),
            ("P3", "Phone", "Tech", None, day("2016-03-08"))]


def test_lines_carry_the_versions_in_force(spark, out_dir):
    """A version counts on its first day, B and P2 are unknown in January, and P3 was listed after line 5."""
    fact = historical_star.build_historical_star(
        order_lines(spark), spark.createDataFrame(CUSTOMERS, CUSTOMER_UPDATES_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCT_LISTINGS_SCHEMA), out_dir)
    got = {row.row_id: (row.customer_valid_from, row.segment, row.product_valid_from, row.category) for row in fact.collect()}
    assert got == {1: (day("2016-01-15T23:00:00"), "New", day("2016-01-01"), "Furniture"), 2: (None,) * 4,
                   5: (day("2010-01-01"), None, None, None), 6: (None, None, day("2016-03-08"), "Tech"), 7: (None,) * 4}
    unknown = spark.read.parquet(f"{out_dir}/lines_without_version/version=1")
    assert sorted(rows(unknown)) == [(2, "customer_id", "B"), (2, "product_id", "P2"), (5, "product_id", "P3"),
                                     (7, "customer_id", "D")]
    assert spark.read.parquet(f"{out_dir}/customer_history/version=1").count() == 5


def test_a_repeated_version_publishes_nothing(spark, out_dir, monkeypatch):
    history = historical_star.product_history
    monkeypatch.setattr(historical_star, "product_history", lambda listings: history(listings).unionByName(history(listings)))
    with pytest.raises(KeyCheckError, match="not once in product_history"):
        historical_star.build_historical_star(
            order_lines(spark), spark.createDataFrame(CUSTOMERS, CUSTOMER_UPDATES_SCHEMA),
            spark.createDataFrame(PRODUCTS, PRODUCT_LISTINGS_SCHEMA), out_dir)
    assert versioned.latest_version(spark, out_dir) is None


def test_one_key_over_many_ranges(spark):
    """Almost all rows have one key, with few versions, so versions are carried over several ranges."""
    versions = [("hot", i, i, f"v{i}") for i in range(0, 900, 300)] + [("b", 5, 5, "w")]
    many = [("hot", i % 1000, i) for i in range(3000)] + [("a", 7, 9001), ("b", 4, 9002), ("b", 5, 9003), ("c", 1, 9004), (None, 1, 9005)]
    got = as_of(spark.createDataFrame(many, "k string, t long, id long"),
                spark.createDataFrame(versions, "k string, t long, since long, v string"), "k", "t", "v", "id", buckets=13)
    want = {9001: None, 9002: None, 9003: "w", 9004: None, 9005: None} | {i: f"v{min(i % 1000 // 300, 2) * 300}" for i in range(3000)}
    assert {row.id: row.v for row in got.collect()} == want


# Months as they were known
def test_restated_months(spark):
    """January 2016 closes on 2 March.  Line 1 moved to February since, line 2 was corrected, line 3 came late."""
    def line(row_id, date, sales, loaded):
        return _line(row_id, f"O-{row_id}", date, "A", "P1", "Furniture", "Chairs", "West", sales, "1", "0", day(loaded), f"{loaded}.csv")

    raw = lines_of(
        spark, line(1, "1/5/2016", "10", "2016-01-06"), line(1, "2/5/2016", "11", "2016-05-01"),
        line(2, "1/7/2016", "20", "2016-01-08"), line(2, "1/7/2016", "20", "2016-01-08"), line(2, "1/7/2016", "26", "2016-03-02"),
        line(3, "1/9/2016", "5", "2016-03-02T00:00:01"), line(4, "1/9/2016", "7", "2016-03-01T23:59:59"), line(4, "n/a", "7", "2016-06-01"))
    assert rows(revenue_restatement(raw)) == [
        ("2016-01", D("37.00"), D("31.00"), D("-6.00"), D("-16.22"), 1), ("2016-02", D("0.00"), D("11.00"), D("11.00"), None, 1)]


# Filters keep every sale in its group
def test_a_product_whose_lines_disagree_keeps_its_category(spark, tmp_path):
    def line(row_id, region, category, segment):
        made = list(_line(row_id, "O", "1/5/2016", "A", "P1", category, category, region, "10", "1", "0", T1, "d.csv"))
        made[7] = segment
        return tuple(made)

    lines_of(spark, line(1, "West", "Cables", "Consumer"), line(2, "East", "Keyboards", "Corporate")).write.parquet(
        f"{tmp_path}/order_lines.parquet")
    for filters in ({}, {"regions": ["West"]}, {"years": [2016], "regions": ["West"]}, {"customer_ids": ["A"]},
                    {"categories": ["Keyboards"]}, {"segments": ["Corporate"], "regions": ["West"]}):
        for job in (jobs.category_profitability, jobs.worst_subcategories, jobs.category_profit_rank, jobs.category_avg_discount):
            assert [row[0] for row in job(spark, str(tmp_path), **filters).collect()] == ["Keyboards"]
        assert [row.segment for row in jobs.segment_performance(spark, str(tmp_path), **filters).collect()] == ["Corporate"]
        assert {row.category for row in jobs.customer_360_category_mix(spark, str(tmp_path), **filters).collect()} == {"Keyboards"}
    pack = {(row.report, row.member): row.total_sales for row in jobs.filtered_report_pack(spark, str(tmp_path)).collect()}
    assert pack == {(report, member): D("10.00") for report, member in (
        ("month", "2016-01"), ("region", "West"), ("category", "Keyboards"), ("sub_category", "Keyboards"),
        ("segment", "Corporate"), ("customer", "A"))}


# Baskets
@pytest.mark.parametrize("block", [2, 64])
def test_products_bought_together(spark, monkeypatch, block):
    """P1 and P2 share two of four orders; one order has many products, of which all but these are rare."""
    monkeypatch.setattr(baskets, "BLOCK", block)
    sold = [("O1", "P1"), ("O1", "P2"), ("O1", "P1"), ("O2", "P2"), ("O3", "P1"), ("O4", None), (None, "P1"), (None, "P2"),
            ("O5", "P1"), ("O5", "P2"), *(("O5", f"R{i}") for i in range(20))]
    raw = lines_of(spark, *(_line(i, order, "1/5/2016", "A", product, "c", "s", "West", "1", "1", "0", T1, "d.csv")
                            for i, (order, product) in enumerate(sold)))
    assert rows(baskets.product_affinity(current_lines(raw))) == [("P1", "P2", 2, 2 / 3, 2 / 3, 2 * 4 / 9)]
    assert baskets.product_affinity(current_lines(raw), min_orders=1).count() == 22 * 21 / 2


# Discounts
def test_capped_discounts(spark):
    """60 at 40 % off has a list price of 100, so 80 at 20 %.  Free lines and those without discount or sales stay."""
    given = [("60", "0.4"), ("100", "0.2"), ("0", "1"), ("5", "1"), ("7", None), (None, "0.5"), ("50", "0.5")]
    raw = lines_of(spark, *(_line(i, "O", "1/5/2016", "A", "P", "Tech", "s", "West", sales, "1", discount, T1, "d.csv")
                            for i, (sales, discount) in enumerate(given)))
    [(category, n, sales, profit, gain, margin)] = rows(discount_cap_simulation(current_lines(raw)))
    assert (category, n, sales, profit) == ("Tech", 2, D("222.00"), D("7.00"))
    assert gain == pytest.approx(20 + 30) and margin == pytest.approx(100 * 57 / 272)


# Forecast
def test_forecast_is_close_and_blind_to_the_future(spark, tables_root):
    lines = jobs._lines(spark, f"{tables_root}/sf0.01")
    got = revenue_forecast(lines).collect()
    assert [row.is_backtest for row in got] == [True] * 12 + [False] * 12
    actual = dict(rows(jobs.monthly_revenue(spark, f"{tables_root}/sf0.01")))
    naive = sum(abs(actual[row.order_month] - actual[f"{int(row.order_month[:4]) - 1}{row.order_month[4:]}"]) for row in got[:12])
    assert sum(abs(float(row.actual_sales) - row.forecast_sales) for row in got[:12]) <= 1.5 * float(naive)
    last_year = F.col("order_month") >= got[0].order_month
    changed = lines.withColumn("sales", F.when(last_year, F.col("sales") * 3).otherwise(F.col("sales")).cast("decimal(18,4)"))
    assert [row.forecast_sales for row in revenue_forecast(changed).collect()][:12] == pytest.approx(
        [row.forecast_sales for row in got[:12]])


def test_forecast_from_few_months_and_none(spark):
    got = rows(revenue_forecast(current_lines(order_lines(spark))))
    assert len(got) == 24 and got[0][:3] == ("2016-02", True, D("0.00")) and all(row[3] >= 0 for row in got)
    assert got[0][3] == 200.0  # the mean of the only month before
    assert rows(revenue_forecast(current_lines(order_lines(spark).limit(0)))) == []


def test_why_revenue_changed(spark):
    """P sold 10 units at a list price of 10, then 20 at 12 with 25 % off; Q is new."""
    sold = [("P", "2015", "100", 10, "0"), ("P", "2016", "180", 20, "0.25"), ("Q", "2016", "7", 1, "0")]
    raw = lines_of(spark, *(_line(i, "O", f"1/1/{year}", "A", product, "c", "s", "West", sales, "1", discount, T2, "d.csv", quantity)
                            for i, (product, year, sales, quantity, discount) in enumerate(sold)))
    assert rows(revenue_bridge(current_lines(raw))) == [(2016, D("100.00"), 100.0, 40.0, -60.0, 7.0, D("187.00"))]


def test_missing_ids_are_settled_by_other_lines(spark):
    def line(i, order, customer, product, name):
        return _line(i, order, "1/5/2016", customer, product, "c", "s", "West", "1", "1", "0", T1, "d.csv", name=name)

    raw = lines_of(spark, line(1, "O1", "A", "P1", "Chair"), line(2, "O1", None, None, "Chair"), line(3, "O2", "A", "P2", "Desk"),
                   line(4, "O2", "B", "P3", "Desk"), line(5, "O2", None, None, "Desk"), line(6, None, None, None, None))
    got = repaired_ids(current_lines(raw)).select("row_id", "customer_id", "customer_source", "product_id", "product_source")
    assert sorted(rows(got)) == [
        (1, "A", "line", "P1", "line"), (2, "A", "order", "P1", "name"), (3, "A", "line", "P2", "line"), (4, "B", "line", "P3", "line"),
        (5, None, None, None, None), (6, None, None, None, None)]


def test_loss_scores_are_as_good_as_shares_by_discount(spark, tables_root):
    """Scores of the latest year against the share of losses that each discount had before."""
    lines = jobs._lines(spark, f"{tables_root}/sf0.01").filter("profit IS NOT NULL").select(
        "row_id", "order_year", F.coalesce(F.col("discount").cast("string"), F.lit("none")).alias("d"), (F.col("profit") < 0).cast("int").alias("loss"))
    last = lines.agg(F.max("order_year")).first()[0]
    past = {row.d: row.share for row in lines.filter(F.col("order_year") < last).groupBy("d").agg(F.avg("loss").alias("share")).collect()}
    overall = lines.filter(F.col("order_year") < last).agg(F.avg("loss")).first()[0]
    new = {row.row_id: row for row in lines.filter(F.col("order_year") == last).collect()}
    got = {row.row_id: row for row in jobs.loss_risk_scores(spark, f"{tables_root}/sf0.01").collect()}
    assert set(got) == set(new) and all(row.is_loss == bool(new[i].loss) and 0 <= row.loss_probability <= 1 for i, row in got.items())
    error = sum((row.loss_probability - row.is_loss) ** 2 for row in got.values()) / len(got)
    assert error <= sum((past.get(row.d, overall) - row.loss) ** 2 for row in new.values()) / len(new) + 0.01


def test_nothing_to_learn_from_gives_no_scores(spark, tmp_path):
    order_lines(spark).filter("row_id = 5").write.parquet(f"{tmp_path}/order_lines.parquet")
    assert rows(jobs.loss_risk_scores(spark, str(tmp_path))) == []
