"""Physical plans: built-in expressions only, and scans that read just the needed columns."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from salesmart import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "AggregateInPandas", "WindowInPandas", "FlatMapCoGroupsInPandas")

REPORTS = sorted(name for name, fn in vars(jobs).items()
                 if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                 and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
                 and "output_dir" not in inspect.signature(fn).parameters)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert not [n for n in PYTHON_NODES if n in text]


def _read_schemas(text: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", text)]


def test_kpi_summary_reads_only_needed_columns(spark, folder):
    schemas = _read_schemas(plan_text(jobs.kpi_summary(spark, folder)))
    assert schemas == [{"row_id", "order_date", "sales", "profit", "loaded_at"}]


def test_category_report_reads_only_needed_columns(spark, folder):
    schemas = _read_schemas(plan_text(jobs.category_profitability(spark, folder)))
    assert schemas and all(s == {"row_id", "order_date", "product_id", "category", "sales", "profit", "loaded_at"}
                           for s in schemas)


def test_latest_delivery_is_cut_before_the_shuffle(spark, folder):
    text = plan_text(jobs.kpi_summary(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text
