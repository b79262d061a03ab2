"""The dashboard cube counts ids without holding every id once per slice."""

from __future__ import annotations

import re

from salesmart.operators.cube import _distinct_ids


def test_ids_are_counted_one_at_a_time(spark):
    rows = spark.createDataFrame(
        [("a", 2020, "West", "Toys", None), ("a", 2020, "East", "Toys", None), ("b", 2020, "West", "Toys", None),
         (None, 2021, "West", "Toys", None)], "order_id string, order_year long, region string, category string, segment string")
    counted = _distinct_ids(rows, "order_id", "n")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert not [keys for keys in re.findall(r"keys=\[(.*?)\]", plan) if "order_id" in keys and "by_year" in keys]
    found = {(row.by_year, row.by_region, row.order_year, row.region): row.n
             for row in counted.filter("not by_category and not by_segment").collect()}
    assert found == {(False, False, None, None): 2, (True, False, 2020, None): 2, (False, True, None, "West"): 2,
                     (False, True, None, "East"): 1, (True, True, 2020, "West"): 2, (True, True, 2020, "East"): 1}
