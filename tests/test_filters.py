"""Report jobs on filtered lines of the hand-checked fixture (see ``fixtures.py``); expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.quality import check_foreign_key
from salesmart.plans.model import current_lines

from fixtures import order_lines


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    order_lines(spark).write.parquet(f"{folder}/order_lines.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_share_report_by_category(spark, tables):
    assert rows(jobs.region_contribution(spark, tables, categories=["Tech"])) == [
        ("Central", D("50.00"), D("83.33")), ("South", D("10.00"), D("16.67"))]


def test_growth_report_by_region(spark, tables):
    assert rows(jobs.mom_growth(spark, tables, regions=["West"])) == [
        ("2016-01", D("100.00"), None), ("2017-01", D("0.00"), D("-100.00"))]


def test_ranking_by_year_and_customer(spark, tables):
    assert rows(jobs.customer_revenue_rank(spark, tables, years=[2016], customer_ids=["A", "C", "D"])) == [
        ("A", D("100.00"), 1), ("C", D("50.00"), 2)]


def test_segment_leaves_out_lines_without_customer(spark, tables):
    assert rows(jobs.monthly_revenue(spark, tables, segments=["Consumer"])) == [
        ("2016-01", D("200.00")), ("2016-03", D("50.00")), ("2017-01", D("0.00"))]
    assert rows(jobs.monthly_revenue(spark, tables, segments=["Corporate"])) == []


def test_all_filters_together(spark, tables):
    got = jobs.kpi_summary(spark, tables, years=[2016], regions=["East", "Central"], categories=["Office", "Tech"],
                           segments=["Consumer"], customer_ids=["B", "D"])
    assert rows(got) == [(D("100.00"), D("-10.00"), D("-10.00"))]


@pytest.mark.parametrize("job", [jobs.customer_360_kpis, jobs.customer_360_trend, jobs.customer_360_orders,
                                 jobs.customer_360_category_mix])
def test_one_customer_equals_the_filtered_whole(spark, tables_root, job):
    tables = f"{tables_root}/sf0.001"
    customer = jobs.customer_revenue_rank(spark, tables).filter("customer_id is not null").first().customer_id
    whole = rows(job(spark, tables).filter(F.col("customer_id") == customer))
    assert whole and sorted(map(str, whole)) == sorted(map(str, rows(job(spark, tables, customer_id=customer))))


def test_unknown_keys_are_counted_per_column(spark):
    lines = current_lines(order_lines(spark))
    customers = spark.createDataFrame([("A",), ("P3",), (None,)], "customer_id string")
    products = spark.createDataFrame([("P1",), ("P3",), ("B",)], "product_id string")
    assert sorted(rows(check_foreign_key(lines, customers, products))) == [
        ("customer_id", "B", 1), ("customer_id", "C", 1), ("customer_id", "D", 1), ("product_id", "P2", 1)]
