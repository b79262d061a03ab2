"""Volatility and concentration datasets, against hand values and a brute-force recomputation."""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_UP, Decimal as D

import pytest

from salesmart import jobs
from salesmart.functions.reference_sql import with_lines
from salesmart.operators import growth
from salesmart.operators.growth import MOM_GROWTH_SQL
from salesmart.plans.model import current_lines

from sql_compare import duck_views
from fixtures import order_lines


@pytest.fixture(scope="module")
def lines(spark):
    return current_lines(order_lines(spark))


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.01"


def test_volatility_on_the_fixture(lines):
    # Growth: 2016-01 none, 2016-03 -70.00, 2017-01 -100.00; one figure per year has no spread.
    assert [tuple(r) for r in growth.revenue_volatility(lines).collect()] == [
        (2016, 2, 1, D("-70.00"), None, D("-70.00"), D("-70.00")),
        (2017, 1, 1, D("-100.00"), None, D("-100.00"), D("-100.00")),
    ]


def test_volatility_matches_brute_force(spark, folder):
    monthly = duck_views(folder).execute(MOM_GROWTH_SQL).fetchall()
    by_year: dict[int, list] = {}
    for month, _sales, g in monthly:
        by_year.setdefault(int(month[:4]), []).append(g)
    got = {r.order_year: r for r in jobs.revenue_volatility(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, figures in by_year.items():
        present = [g for g in figures if g is not None]
        r = got[year]
        assert (r.month_count, r.growth_month_count) == (len(figures), len(present))
        mean = (sum(present) / len(present)).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        assert r.mean_mom_growth_pct == mean
        assert (r.min_mom_growth_pct, r.max_mom_growth_pct) == (min(present), max(present))
        if len(present) > 1:
            assert abs(r.stddev_mom_growth_pct - statistics.stdev(float(g) for g in present)) <= 0.011


def test_concentration_matches_brute_force(spark, folder):
    revenues = [r[0] for r in duck_views(folder).execute(with_lines(
        "SELECT sum(sales) FROM lines GROUP BY customer_id HAVING sum(sales) IS NOT NULL")).fetchall()]
    total = sum(revenues)
    share_sq = sum((s / total) ** 2 for s in revenues)
    got = jobs.revenue_concentration_index(spark, folder).first()
    assert got.customer_count == len(revenues)
    assert abs(got.hhi - float(share_sq * 10000)) <= 0.011
    assert abs(got.effective_customers - float(1 / share_sq)) <= 0.011
