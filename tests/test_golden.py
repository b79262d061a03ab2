"""Reports on the hand-checked fixture (see ``fixtures.py``), with expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators import growth, overview, products, quality, regions, shipping
from salesmart.plans.model import current_lines, product_attributes

from fixtures import order_lines


@pytest.fixture(scope="module")
def raw(spark):
    return order_lines(spark)


@pytest.fixture(scope="module")
def lines(raw):
    return current_lines(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_current_lines_keep_latest_valid_delivery(lines):
    got = {r.row_id: r.sales for r in lines.collect()}
    assert got == {1: D("100.0000"), 2: D("100.0000"), 5: D("50.0000"), 6: D("10.0000"), 7: D("0.0000")}


def test_kpi_summary_rounds_half_away_from_zero(lines):
    # profit 16.005 -> 16.01; margin 16.005 / 260 = 6.1557...% -> 6.16
    assert rows(overview.kpi_summary(lines)) == [(D("260.00"), D("16.01"), D("6.16"))]


def test_kpi_summary_of_no_lines_is_null(lines):
    assert rows(overview.kpi_summary(lines.filter("1 = 0"))) == [(None, None, None)]


def test_loss_transactions_keep_the_loss_negative(lines):
    assert rows(overview.loss_transactions(lines)) == [(1, D("100.00"), D("-10.00"))]


def test_mom_growth_steps_over_months_without_lines(lines):
    assert rows(growth.mom_growth(lines)) == [
        ("2016-01", D("200.00"), None),
        ("2016-03", D("60.00"), D("-70.00")),
        ("2017-01", D("0.00"), D("-100.00")),
    ]


def test_calendar_growth_fills_every_month(lines):
    got = rows(growth.calendar_growth(lines))
    assert [r[0] for r in got] == [f"2016-{m:02d}" for m in range(1, 13)] + ["2017-01"]
    by_month = {r[0]: r[1:] for r in got}
    assert by_month["2016-01"] == (D("200.00"), None, None, D("200.00"))
    assert by_month["2016-02"] == (D("0.00"), D("-100.00"), None, D("200.00"))
    assert by_month["2016-03"] == (D("60.00"), None, None, D("260.00"))
    assert by_month["2016-04"] == (D("0.00"), D("-100.00"), None, D("260.00"))
    assert by_month["2017-01"] == (D("0.00"), None, D("-100.00"), D("260.00"))


def test_running_revenue_ends_at_total_revenue(lines):
    assert rows(growth.running_revenue(lines))[-1] == ("2017-01", D("0.00"), D("260.00"))


def test_target_is_previous_actual_plus_ten_percent(lines):
    assert rows(growth.target_vs_actual(lines)) == [
        (2016, D("260.00"), None, None),
        (2017, D("0.00"), D("286.00"), D("-286.00")),
    ]


def test_product_dimension_takes_the_greatest_value(spark):
    df = spark.createDataFrame(
        [("P1", "apple", "Zed"), ("P1", "Zed", None), ("P2", None, None)],
        "product_id string, product_name string, category string").withColumn("sub_category", F.col("category"))
    assert sorted(rows(product_attributes(df)), key=str) == sorted(
        [("P1", "apple", "Zed", "Zed"), ("P2", None, None, None)], key=str)


def test_worst_subcategories(lines):
    assert rows(products.worst_subcategories(lines)) == [
        ("Paper", D("100.00"), D("-10.00"), D("-10.00")),
        ("Phones", D("60.00"), D("6.01"), D("10.01")),
        ("Chairs", D("100.00"), D("20.00"), D("20.00")),
    ]


def test_discount_levels_round_half_away(lines):
    assert rows(products.discount_impact(lines)) == [
        (None, D("0.00"), 1), (D("0.00"), D("1.00"), 1), (D("0.01"), D("5.01"), 1),
        (D("0.10"), D("20.00"), 1), (D("0.20"), D("-10.00"), 1)]


def test_region_scorecard_ranks(lines):
    assert rows(regions.region_scorecard(lines)) == [
        ("East", D("100.00"), D("-10.00"), D("-10.00"), 1, 4),
        ("West", D("100.00"), D("20.00"), D("20.00"), 1, 1),
        ("Central", D("50.00"), D("5.01"), D("10.01"), 3, 2),
        ("South", D("10.00"), D("1.00"), D("10.00"), 4, 3),
    ]


def test_redelivered_lines(raw):
    got = {r.row_id: (r.deliveries, r.versions, r.changed) for r in quality.redelivered_lines(raw).collect()}
    assert got == {1: (2, 2, True), 2: (2, 1, False), 4: (2, 2, False)}


def test_null_profile_counts_missing_ids(raw):
    assert rows(quality.null_profile(raw)) == [(0, 1, 1, 0)]


def test_backfill_region_matches_by_row_id(spark, lines):
    from salesmart.plans.model import backfill_region, fact_rows
    fact = fact_rows(lines).drop("region").unionByName(
        spark.createDataFrame([(99,)], "row_id bigint"), allowMissingColumns=True)
    got = {r.row_id: r.region for r in backfill_region(fact, lines).collect()}
    assert got == {1: "West", 2: "East", 5: "Central", 6: "South", 7: "West", 99: None}


def test_ship_lead_time_counts_undated_lines_and_keeps_negative_lead_times(lines):
    ship = {1: ("1/19/2016", "Ground"), 2: ("01/19/2016", "Ground"), 5: ("2/30/2016", "Same Day"),
            6: (None, "Same Day"), 7: ("1/3/2017", None)}
    date_col, mode_col = F.lit(None).cast("string"), F.lit(None).cast("string")
    for row_id, (date, mode) in ship.items():
        date_col = F.when(F.col("row_id") == row_id, F.lit(date).cast("string")).otherwise(date_col)
        mode_col = F.when(F.col("row_id") == row_id, F.lit(mode).cast("string")).otherwise(mode_col)
    shipped = lines.withColumn("ship_date", date_col).withColumn("ship_mode", mode_col)
    # Ground: 4 and -1 days (shipped before the order date); Same Day: an impossible and a missing date.
    assert rows(shipping.ship_lead_time(shipped)) == [
        (None, 1, 1, D("0.00"), D("1.00"), 1, 1),
        ("Ground", 2, 2, D("200.00"), D("1.50"), -1, 4),
        ("Same Day", 2, 0, D("60.00"), None, None, None),
    ]
