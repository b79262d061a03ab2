"""Exact rounding of percentages and means, and distributed running totals, against brute force."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.measures import mean_r2, pct, r2
from salesmart.functions.ordering import next_in_key, running_totals


def _half_away(x: Decimal) -> Decimal:
    # ROUND_HALF_UP in the decimal module rounds ties away from zero.
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _pairs(seed: int, count: int) -> list[tuple[Decimal, Decimal]]:
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        d = Decimal(rng.randint(-10**8, 10**8)) / 10000
        n = Decimal(rng.randint(-10**8, 10**8)) / 10000
        out.append((n, d))
    # Deliberate ties: n / d * 100 ends in exactly 5 at the third decimal.
    for k in range(1, 200):
        d = Decimal(8 * k)
        n = d * Decimal(rng.randint(1, 999)) / 1000 + d / 200000
        out.append((n.quantize(Decimal("0.0001")), d))
        out.append((-n.quantize(Decimal("0.0001")), d))
    out += [(Decimal("1"), Decimal("0")), (Decimal("0"), Decimal("3")), (Decimal("1.005"), Decimal("100"))]
    return out


def test_pct_is_exact(spark):
    pairs = _pairs(7, 800)
    df = spark.createDataFrame(pairs, "n decimal(18,4), d decimal(18,4)")
    got = df.select("n", "d", pct("n", "d").alias("p")).collect()
    for r in got:
        expected = None if r.d == 0 else _half_away(r.n * 100 / r.d) if r.d else None
        assert r.p == expected, (r.n, r.d)


def test_pct_of_null_is_null(spark):
    df = spark.createDataFrame([(None, Decimal(1)), (Decimal(1), None)], "n decimal(18,4), d decimal(18,4)")
    assert [r.p for r in df.select(pct("n", "d").alias("p")).collect()] == [None, None]


def test_mean_is_exact(spark):
    rng = random.Random(3)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 10000, rng.randint(1, 5000)) for _ in range(1000)]
    rows += [(Decimal("0.0250"), 2), (Decimal("-0.0250"), 2), (Decimal("7"), 0)]
    df = spark.createDataFrame(rows, "s decimal(38,4), c bigint")
    for r in df.select("s", "c", mean_r2("s", "c").alias("m")).collect():
        expected = None if r.c == 0 else _half_away(r.s / Decimal(r.c))
        assert r.m == expected, (r.s, r.c)


def test_r2_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.0049"),)], "x decimal(18,4)")
    assert [r.y for r in df.select(r2("x").alias("y")).collect()] == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]


def test_running_totals_equal_a_global_window(spark):
    rng = random.Random(11)
    # Heavy ties on the leading column, a NULL value and a NULL key.
    rows = [(f"k{i:05d}", Decimal(rng.choice([0, 5, 5, 5, 10, 250, 1000]))) for i in range(3000)]
    rows += [(None, Decimal(5)), ("z-null", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,4)").repartition(5)
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("k")]
    got = (running_totals(df, order, ["v"], buckets=7)
           .select("k", "v", "_pos", "_run_v").toPandas().sort_values("_pos").reset_index(drop=True))
    w = Window.orderBy(*order)
    expected = (df.select("k", "v", F.row_number().over(w).alias("_pos"),
                          F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run_v"))
                .toPandas().sort_values("_pos").reset_index(drop=True))
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


def test_next_in_key_equals_lead_on_a_hot_key(spark):
    rng = random.Random(5)
    # One key holds most rows, so it spans several range buckets; a NULL key and single-row keys too.
    rows = [("hot", t) for t in rng.sample(range(100000), 2500)]
    rows += [(f"k{i}", t) for i in range(200) for t in rng.sample(range(1000), rng.randint(1, 4))]
    rows += [(None, 3), (None, 1)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = sorted((r.k or "", r.t, r._next) for r in next_in_key(df, "k", "t", buckets=6).collect())
    lead = F.lead("t").over(Window.partitionBy("k").orderBy("t"))
    expected = sorted((r.k or "", r.t, r._next) for r in df.select("k", "t", lead.alias("_next")).collect())
    assert got == expected
