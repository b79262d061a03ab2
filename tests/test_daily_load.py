"""The nightly load: outcomes worked out by hand, and one load of everything equals many small ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salesmart.plans import daily_load, versioned, warehouse
from salesmart.plans.daily_load import (LOAD_DAILY_DROPS_SQL, load_daily_drops, load_log, rejected_deliveries, replay,
                                             withdraw_drop)
from salesmart.plans.warehouse import published_table
from salesmart.sources.tables import read_order_lines

from fixtures import order_lines
from sql_compare import duck_views, normalized


def log_rows(df):
    return sorted(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_order_lines(spark, folder)


def test_outcomes_of_each_drop(spark, out_dir):
    """Drop 1: lines 1, 2 (twice), 4, 5, 6 and the impossible date of 3.  Drop 2: 1 again, 4 loses its date, 7 is new."""
    got = load_daily_drops(order_lines(spark), out_dir)
    assert got.columns == ["source_file", "row_count", "repeat_count", "rejected_count", "inserted_count", "updated_count",
                           "removed_count"]
    assert log_rows(got) == [("drop1.csv", 7, 1, 1, 5, 0, 0), ("drop2.csv", 3, 0, 1, 1, 1, 1)]
    assert sorted(row.row_id for row in published_table(spark, out_dir, "fact_orders").collect()) == [1, 2, 5, 6, 7]
    assert sorted((row.row_id, row.source_file, row.reason) for row in rejected_deliveries(spark, out_dir).collect()) == [
        (3, "drop1.csv", "bad_order_date"), (4, "drop2.csv", "bad_order_date")]


def test_drop_by_drop_equals_all_at_once(spark, raw, folder, out_dir):
    expected = normalized(duck_views(folder).execute(LOAD_DAILY_DROPS_SQL).fetchall())
    times = raw.agg(F.expr("percentile(unix_seconds(loaded_at), array(0.3, 0.7))")).first()[0]
    files = raw.groupBy("source_file").agg(F.min(F.unix_seconds("loaded_at")).alias("t"))
    for until in (*times, 2**40):
        got = load_daily_drops(raw.join(files.filter(F.col("t") < until), "source_file", "left_semi"), out_dir)
    assert normalized(got.collect()) == expected
    fact = published_table(spark, out_dir, "fact_orders")
    totals = got.agg(F.sum("inserted_count") - F.sum("removed_count")).first()[0]
    assert fact.count() == totals == fact.select("row_id").distinct().count()
    whole = warehouse.build_star_schema(raw, f"{out_dir}/again")
    for name in warehouse.STAR_TABLES:
        built = published_table(spark, f"{out_dir}/again", name)
        assert normalized(published_table(spark, out_dir, name).select(*built.columns).collect()) == normalized(built.collect())
    assert whole == 1


def test_loading_again_changes_nothing(spark, out_dir):
    raw = order_lines(spark)
    first = log_rows(load_daily_drops(raw, out_dir))
    assert log_rows(load_daily_drops(raw, out_dir)) == first
    assert versioned.latest_version(spark, out_dir) == 1
    # A made-up drop that only brings old news: a copy of line 1, and a version older than the stored one.
    late = raw.filter("row_id = 1").withColumn("source_file", F.lit("drop3.csv"))
    assert ("drop3.csv", 2, 2, 0, 0, 0, 0) in log_rows(load_daily_drops(late, out_dir))
    assert published_table(spark, out_dir, "fact_orders").filter("row_id = 1").first().sales == 100


def test_a_load_that_stops_is_done_again(spark, out_dir, monkeypatch):
    raw = order_lines(spark)
    early = raw.filter("source_file = 'drop1.csv'")
    first = log_rows(load_daily_drops(early, out_dir))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versioned, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            load_daily_drops(raw, out_dir)
    assert log_rows(load_log(spark, out_dir)) == first
    assert log_rows(load_daily_drops(raw, out_dir)) == [("drop1.csv", 7, 1, 1, 5, 0, 0), ("drop2.csv", 3, 0, 1, 1, 1, 1)]


def test_a_failed_key_check_publishes_nothing(spark, out_dir):
    raw = order_lines(spark)
    load_daily_drops(raw, out_dir)
    before = log_rows(load_log(spark, out_dir))
    no_id = raw.limit(1).withColumns({"row_id": F.lit(None).cast("long"), "source_file": F.lit("broken.csv"),
                                      "loaded_at": F.lit(dt.datetime(2016, 6, 1))})
    with pytest.raises(warehouse.KeyCheckError, match="fact_orders"):
        load_daily_drops(no_id, out_dir)
    assert versioned.latest_version(spark, out_dir) == 1
    assert log_rows(load_log(spark, out_dir)) == before
    assert rejected_deliveries(spark, out_dir).count() == 2


def test_no_drops_give_an_empty_log(spark, out_dir):
    assert load_daily_drops(order_lines(spark).limit(0), out_dir).collect() == []


def test_a_withdrawn_drop_stays_away(spark, out_dir):
    """Without drop 2 line 1 has its old sales again, line 4 is back and line 7 is gone."""
    raw = order_lines(spark)
    load_daily_drops(raw, out_dir)
    expected = [(1, "restored", 100, 50), (4, "returned", None, 40), (7, "removed", 0, None)]
    assert log_rows(withdraw_drop(raw, out_dir, "drop2.csv")) == expected
    after = {row.row_id: row.sales for row in published_table(spark, out_dir, "fact_orders").collect()}
    assert after == {1: 50, 2: 100, 4: 40, 5: 50, 6: 10}
    version = versioned.latest_version(spark, out_dir)
    assert log_rows(withdraw_drop(raw, out_dir, "drop2.csv")) == expected
    load_daily_drops(raw, out_dir)
    assert versioned.latest_version(spark, out_dir) == version
    # A made-up later drop applies to the lines as they are now.
    later = raw.filter("row_id = 7").withColumns({"source_file": F.lit("drop3.csv"), "loaded_at": F.lit(dt.datetime(2016, 6, 1))})
    assert ("drop3.csv", 1, 0, 0, 1, 0, 0) in log_rows(load_daily_drops(later, out_dir))
    assert log_rows(withdraw_drop(raw, out_dir, "drop1.csv"))[0][:2] == (1, "removed")
    assert [row.row_id for row in published_table(spark, out_dir, "fact_orders").collect()] == [7]


def test_deliveries_are_sorted_once(spark, raw):
    """Each sort of whole rows takes as much memory again."""
    plan = replay(raw, raw.limit(0))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_deliveries_stay_in_place_while_known_drops_are_left_out(spark, raw):
    known = spark.createDataFrame([(raw.first().source_file,)], "source_file string")
    left = daily_load.not_in_drops(raw, known)
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert left.count() == raw.filter(F.col("source_file") != known.first().source_file).count()


def test_lines_stay_in_place_when_a_drop_is_withdrawn(spark, out_dir, monkeypatch):
    """Tables too large for Spark to broadcast them by itself: no stored line is shuffled to replace those of the drop."""
    raw = order_lines(spark)
    load_daily_drops(raw, out_dir)
    plans, write = {}, versioned.write_version

    def noted(df, root, *args, **options):
        plans[root.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, root, *args, **options)

    monkeypatch.setattr(versioned, "write_version", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        withdraw_drop(raw, out_dir, "drop2.csv")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plans["deliveries"]
    assert "Exchange" not in plans["fact_orders"]


def test_a_drop_with_too_many_lines_to_broadcast_is_withdrawn_alike(spark, out_dir, monkeypatch):
    raw = order_lines(spark)
    load_daily_drops(raw, out_dir)
    monkeypatch.setattr(daily_load, "MOST_SENT_IDS", 0)
    assert log_rows(withdraw_drop(raw, out_dir, "drop2.csv")) == [
        (1, "restored", 100, 50), (4, "returned", None, 40), (7, "removed", 0, None)]
    after = {row.row_id: row.sales for row in published_table(spark, out_dir, "fact_orders").collect()}
    assert after == {1: 50, 2: 100, 4: 40, 5: 50, 6: 10}
