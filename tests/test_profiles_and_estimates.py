"""Jobs whose result is open or approximate, checked against brute force on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from salesmart import jobs
from salesmart.sources.tables import ORDER_LINES_SCHEMA

from sql_compare import duck_views, normalized


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


def test_preview_rows_are_actual_rows(spark, folder, con):
    got = jobs.preview_rows(spark, folder)
    assert got.columns == [f.name for f in ORDER_LINES_SCHEMA.fields]
    got_rows = normalized(got.collect())
    assert len(got_rows) == 10
    table = Counter(normalized(con.execute("SELECT * FROM order_lines").fetchall()))
    for row, times in Counter(got_rows).items():
        assert table[row] >= times


def test_column_profile_counts_every_column(spark, folder, con):
    got = {r.column_name: (r.data_type, r.non_null_count) for r in jobs.column_profile(spark, folder).collect()}
    assert list(got) == [f.name for f in ORDER_LINES_SCHEMA.fields]
    for field in ORDER_LINES_SCHEMA.fields:
        expected = con.execute(f"SELECT count({field.name}) FROM order_lines").fetchone()[0]
        assert got[field.name] == (field.dataType.simpleString(), expected)


def test_order_value_quantiles_are_within_one_percent_in_rank(spark, folder):
    from salesmart.operators.approx import order_values
    from salesmart.plans.model import current_lines
    from salesmart.sources.tables import read_order_lines
    values = sorted(r.order_value for r in order_values(current_lines(read_order_lines(spark, folder))).collect())
    n = len(values)
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.order_value]
        assert ranks, "the estimate must be the value of an actual order"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_monthly_active_customers_close_to_exact(spark, folder, con):
    from salesmart.functions.reference_sql import with_lines
    exact = dict(con.execute(with_lines(
        "SELECT order_month, count(DISTINCT customer_id) FROM lines GROUP BY order_month")).fetchall())
    got = {r.order_month: r.active_customers for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(0.05 * n, 2), month
