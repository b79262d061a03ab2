"""Upserts, incremental totals and streams: same result however the drops arrive, and safe to rerun."""

from __future__ import annotations

import datetime
import glob
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from salesmart.plans.dimensions import store_customer_current
from salesmart.plans import versioned
from salesmart.plans.fact_store import UPSERT_FACT_ORDERS_SQL, upsert_drops
from salesmart.plans.monthly import INCREMENTAL_MONTHLY_REVENUE_SQL, incremental_monthly_revenue, monthly_report
from salesmart.plans.warehouse import key_violations
from salesmart.sources.tables import CUSTOMER_UPDATES_SCHEMA, read_customer_updates, read_order_lines
from salesmart.streaming import jobs as streams

from sql_compare import duck_views, normalized


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_order_lines(spark, folder)


@pytest.fixture(scope="module")
def expected_fact(folder):
    return normalized(duck_views(folder).execute(UPSERT_FACT_ORDERS_SQL).fetchall())


def drops_before(raw, fraction_of_drops: float):
    """The raw rows of the earliest drops (by first load time), as a share of all drops."""
    firsts = raw.groupBy("source_file").agg(F.min("loaded_at").alias("t"))
    ordered = [r.source_file for r in firsts.orderBy("t", "source_file").collect()]
    keep = ordered[: int(len(ordered) * fraction_of_drops)]
    return raw.filter(F.col("source_file").isin(keep))


def test_upsert_resumes_and_ignores_applied_drops(spark, raw, expected_fact, out_dir):
    upsert_drops(drops_before(raw, 0.5), out_dir, n_batches=2)
    assert normalized(upsert_drops(raw, out_dir, n_batches=3).collect()) == expected_fact
    version = versioned.latest_version(spark, out_dir)
    assert normalized(upsert_drops(raw, out_dir, n_batches=3).collect()) == expected_fact
    assert versioned.latest_version(spark, out_dir) == version == 5


def test_upsert_batching_does_not_matter(spark, raw, expected_fact, out_dir):
    assert normalized(upsert_drops(raw, out_dir).collect()) == expected_fact


def test_incremental_monthly_equals_full_recompute(spark, raw, folder, out_dir):
    incremental_monthly_revenue(drops_before(raw, 0.3), out_dir, n_batches=2)
    got = incremental_monthly_revenue(raw, out_dir, n_batches=3)
    expected = duck_views(folder).execute(INCREMENTAL_MONTHLY_REVENUE_SQL).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_a_merge_stopped_before_its_commit_is_done_again(spark, raw, folder, out_dir, monkeypatch):
    incremental_monthly_revenue(drops_before(raw, 0.5), out_dir)
    before = normalized(monthly_report(spark, out_dir).collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versioned, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental_monthly_revenue(raw, out_dir)
    assert normalized(monthly_report(spark, out_dir).collect()) == before
    expected = duck_views(folder).execute(INCREMENTAL_MONTHLY_REVENUE_SQL).fetchall()
    assert normalized(incremental_monthly_revenue(raw, out_dir).collect()) == normalized(expected)


def _split_into_files(raw, target: str, parts: int) -> list[str]:
    raw.repartitionByRange(parts, "loaded_at").write.parquet(target)
    return sorted(glob.glob(f"{target}/part-*.parquet"))


def test_stream_restart_neither_loses_nor_doubles(spark, raw, expected_fact, tmp_path):
    files = _split_into_files(raw, str(tmp_path / "split"), 4)
    source = tmp_path / "incoming"
    source.mkdir()
    for f in files[:2]:
        shutil.copy(f, source / os.path.basename(f))
    store_root, checkpoint = str(tmp_path / "store"), str(tmp_path / "chk")
    streams.stream_fact_orders(spark, str(source), store_root, checkpoint, max_files=1)
    for f in files[2:]:
        shutil.copy(f, source / os.path.basename(f))
    got = streams.stream_fact_orders(spark, str(source), store_root, checkpoint, max_files=1)
    assert normalized(got.collect()) == expected_fact
    again = streams.stream_fact_orders(spark, str(source), store_root, checkpoint)
    assert normalized(again.collect()) == expected_fact


def test_customer_current_upsert_is_idempotent(spark, folder, tmp_path):
    feed = read_customer_updates(spark, folder)
    root = str(tmp_path / "current")
    first = normalized(store_customer_current(feed, root).collect())
    second = normalized(store_customer_current(feed, root).collect())
    assert first == second
    assert len(first) == feed.select("customer_id").distinct().count()


def test_key_violations_count_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    assert key_violations(df, ["k"]) == 2
    assert key_violations(df.filter("k is not null and k <> 1"), ["k"]) == 0


def test_published_fact_is_partitioned_by_year_and_complete(spark, raw, tmp_path):
    from salesmart.plans.warehouse import build_star_schema, published_table
    root = str(tmp_path / "warehouse")
    build_star_schema(raw, root)
    fact = published_table(spark, root, "fact_orders")
    assert "order_year" in fact.columns
    years = {p.name.split("=", 1)[1] for p in (tmp_path / "warehouse" / "fact_orders").glob("version=*/order_year=*")}
    assert years == {str(r.y) for r in fact.selectExpr("year(order_date) AS y").distinct().collect()}
    assert fact.filter("order_year <> year(order_date)").count() == 0
    assert fact.count() == fact.select("row_id").distinct().count()
    again = build_star_schema(raw, root)
    assert published_table(spark, root, "fact_orders").count() == fact.count() and again == 2


def test_warehouse_inventory_lists_latest_version_with_counts_and_commit_time(spark, raw, tmp_path):
    import datetime

    from salesmart.plans.warehouse import (STAR_TABLES, build_star_schema, published_table, scan_fact,
                                           warehouse_inventory)
    root = str(tmp_path / "warehouse")
    started = datetime.datetime.now().replace(microsecond=0)
    build_star_schema(raw, root)
    first = {r.table_name: r for r in warehouse_inventory(spark, root).collect()}
    assert set(first) == set(STAR_TABLES)
    for name, row in first.items():
        assert row.version == 1
        assert row.row_count == published_table(spark, root, name).count()
    assert first["fact_orders"].row_count == scan_fact(spark, root).count()
    assert len({r.committed_at for r in first.values()}) == 1
    assert started <= first["fact_orders"].committed_at
    build_star_schema(raw, root)
    second = warehouse_inventory(spark, root).collect()
    assert {r.version for r in second} == {2}
    assert {r.table_name: r.row_count for r in second} == {n: r.row_count for n, r in first.items()}
    assert second[0].committed_at >= first["fact_orders"].committed_at


def test_current_customers_take_the_latest_change(spark, out_dir):
    t = datetime.datetime
    # Made-up change rows: a same-time tie on C1, a NULL name on C3, a later and an older change on C2.
    first = spark.createDataFrame([
        ("C1", "Ann", "Consumer", t(2020, 1, 1)), ("C1", "Bea", "Consumer", t(2020, 1, 1)),
        ("C2", "Cid", "Corporate", t(2020, 1, 1)), ("C3", None, "Home Office", t(2020, 2, 1)),
    ], CUSTOMER_UPDATES_SCHEMA)
    second = spark.createDataFrame([("C2", "Cyd", "Consumer", t(2021, 1, 1)),
                                    ("C2", "Old", "Consumer", t(2019, 1, 1))], CUSTOMER_UPDATES_SCHEMA)
    store_customer_current(first, out_dir)
    for _ in range(2):
        assert sorted(map(tuple, store_customer_current(second, out_dir).collect())) == [
            ("C1", "Bea", "Consumer", t(2020, 1, 1)), ("C2", "Cyd", "Consumer", t(2021, 1, 1)),
            ("C3", None, "Home Office", t(2020, 2, 1))]


def test_build_with_a_repeated_or_unknown_key_publishes_nothing(spark, tmp_path, monkeypatch):
    from fixtures import order_lines
    from salesmart.plans import versioned, warehouse
    raw, root, tables = order_lines(spark), str(tmp_path / "warehouse"), warehouse.star_tables

    def repeated(lines):
        made = tables(lines)
        return {**made, "fact_orders": made["fact_orders"].unionByName(made["fact_orders"].limit(1))}

    def orphaned(lines):
        made = tables(lines)
        return {**made, "dim_products": made["dim_products"].limit(1)}

    for broken, message in ((repeated, "fact_orders: 1 values"), (orphaned, "not in dim_products")):
        monkeypatch.setattr(warehouse, "star_tables", broken)
        with pytest.raises(warehouse.KeyCheckError, match=message):
            warehouse.build_star_schema(raw, root)
        assert versioned.latest_version(spark, root) is None


def test_streams_add_to_a_store_that_holds_lines(spark, raw, expected_fact, tmp_path):
    files = _split_into_files(raw, str(tmp_path / "split"), 3)
    root = str(tmp_path / "store")
    upsert_drops(spark.read.parquet(files[0]), root, 2)
    for i, file in enumerate(files[1:]):
        got = streams.stream_fact_orders(spark, f"{file}*", root, str(tmp_path / f"checkpoint{i}"))
    assert normalized(got.collect()) == expected_fact


def test_drop_audit_counts_repeats_over_micro_batches(spark, raw, tmp_path):
    files = raw.repartition(3)
    files.write.parquet(str(tmp_path / "split"))
    source = str(tmp_path / "split" / "part-*.parquet")
    checkpoint = str(tmp_path / "checkpoint")
    got = streams.stream_drop_audit(spark, source, str(tmp_path / "audit"), checkpoint, max_files=1)
    whole = streams.drop_audit(streams.audited_deliveries(raw))
    assert normalized(got.collect()) == normalized(whole.collect())
    assert got.agg({"repeat_count": "sum"}).first()[0] == raw.count() - raw.distinct().count()
    again = streams.stream_drop_audit(spark, source, str(tmp_path / "audit"), checkpoint, max_files=1)
    assert normalized(again.collect()) == normalized(whole.collect())


def test_missing_regions_come_from_unambiguous_postal_codes(spark):
    from salesmart.plans.model import repaired_regions
    lines = spark.createDataFrame([(1, "West", "1"), (2, None, "1"), (3, None, "2"), (4, None, None), (5, None, "9")],
                                  "row_id long, region string, postal_code string")
    areas = spark.createDataFrame([("1", "East"), ("1", "East"), ("2", "East"), ("2", "South"), (None, "West")],
                                  "postal_code string, region string")
    got = repaired_regions(lines, areas).select("row_id", "region", "region_source")
    assert sorted(map(tuple, got.collect())) == [
        (1, "West", "line"), (2, "East", "postal_area"), (3, None, None), (4, None, None), (5, None, None)]


def test_build_with_a_null_row_id_publishes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    from fixtures import order_lines
    from salesmart.plans import versioned
    from salesmart.plans.warehouse import KeyCheckError, build_star_schema
    raw = order_lines(spark)
    broken = raw.withColumn("row_id", F.when(F.col("row_id") == 1, F.lit(None)).otherwise(F.col("row_id")))
    root = str(tmp_path / "warehouse")
    with pytest.raises(KeyCheckError, match="fact_orders"):
        build_star_schema(broken, root)
    assert versioned.latest_version(spark, root) is None
    assert build_star_schema(raw, root) == 1


def test_drop_audit_spreads_the_deliveries_of_one_file(spark, raw, tmp_path):
    """Also when they come together, as after a join by file."""
    streams.audited_deliveries(raw).write.parquet(str(tmp_path / "deliveries"))
    together = spark.read.parquet(str(tmp_path / "deliveries")).repartition("source_file")
    plan = streams.drop_audit(together)._jdf.queryExecution().executedPlan().toString()
    assert any("row_id" in keys for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan))
