"""Laws that tie the reports together, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import growth, overview, products, regions
from salesmart.plans.model import current_lines
from salesmart.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def raw(spark, tables_root):
    return read_order_lines(spark, f"{tables_root}/sf0.01")


@pytest.fixture(scope="module")
def lines(raw):
    return current_lines(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_running_total_ends_at_total_revenue(lines):
    assert rows(growth.running_revenue(lines))[-1][2] == rows(overview.kpi_summary(lines))[0][0]


def test_calendar_has_every_month_between_first_and_last(lines):
    months = [r[0] for r in rows(growth.calendar_growth(lines))]
    first, last = months[0], months[-1]
    span = (int(last[:4]) - int(first[:4])) * 12 + int(last[5:]) - int(first[5:]) + 1
    assert len(months) == span == len(set(months))


def test_scorecard_years_agree_with_yearly_revenue(lines):
    scorecard = {r[0]: r[1] for r in rows(overview.executive_scorecard(lines))}
    assert scorecard == dict(rows(growth.yearly_revenue(lines)))


@pytest.mark.parametrize("report", [overview.kpi_summary, products.category_profitability, regions.region_scorecard,
                                    growth.calendar_growth])
def test_repartitioning_the_input_changes_nothing(raw, lines, report):
    shuffled = current_lines(raw.repartition(7, F.rand(3)))
    assert rows(report(shuffled)) == rows(report(lines))
