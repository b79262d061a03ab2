"""Every job that has a plain-SQL statement returns what DuckDB computes from that statement.

The statements state each report over the raw input tables; they share no
code with the Spark jobs apart from the literal rounding rules.  Both run on
the sf0.01 tables and on the small ``odd`` set (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.sql_statements import statements

from sql_compare import duck_views, normalized

STATEMENTS = statements()
TABLE_SETS = ("sf0.01", "odd")


def test_every_statement_names_a_job():
    missing = [name for name in STATEMENTS if not callable(getattr(jobs, name, None))]
    assert not missing


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, table_set, name, tmp_path):
    folder, con = table_set
    job = getattr(jobs, name)
    kwargs = {"output_dir": str(tmp_path / name)} if "output_dir" in job.__code__.co_varnames else {}
    got = job(spark, folder, **kwargs)
    expected = con.execute(STATEMENTS[name])
    expected_columns = [d[0] for d in expected.description]
    assert got.columns == expected_columns
    assert normalized(got.collect()) == normalized(expected.fetchall())
