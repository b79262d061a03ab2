"""Exact global positions and running totals without a single-partition window.

A window ordered over a whole table with no partition key puts every row in
one task.  ``running_totals`` gives the same result in a distributed way:

1. range-partition the rows on the full sort key (ties on the leading column
   are split by the later columns, so even a large tie is spread out);
2. checkpoint that layout, so partition ids are stable for the next steps;
3. count and sum each partition (at most ``buckets`` rows), and turn those
   into exclusive offsets with a window over that small table;
4. broadcast the offsets (size bounded by ``buckets``) and add them to a
   window partitioned by the range bucket.

The sort key must be a total order (no two rows equal on all of it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.storage import checkpointed


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str],
                   buckets: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order``) and ``_run_<c>`` (inclusive running sum) per ``sums``.

    ``order`` is a list of sort expressions such as ``F.desc_nulls_last("x")``
    forming a total order.  Running sums skip NULLs, as SQL sums do.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    laid_out = checkpointed(df.repartitionByRange(buckets, *order)
                              .withColumn("_bucket", F.spark_partition_id()))
    stats = laid_out.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_t_{c}").over(before).alias(f"_off_{c}") for c in sums])
    inside = Window.partitionBy("_bucket").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = laid_out.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn("_pos", F.col("_off_n") + F.row_number().over(inside))
    for c in sums:
        part = F.sum(c).over(running)
        off = F.col(f"_off_{c}")
        out = out.withColumn(
            f"_run_{c}",
            F.when(part.isNull(), off).when(off.isNull(), part).otherwise(part + off))
    return out.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sums])


def next_in_key(df: DataFrame, key: str, order: str, buckets: int | None = None) -> DataFrame:
    """Add ``_next``: the next greater ``order`` value among rows with the same ``key`` (NULL for the last).

    The same as ``lead(order)`` over ``Window.partitionBy(key).orderBy(order)``,
    but a key with a large share of all rows is not sent to one task: rows are
    range-partitioned on ``(key, order)``, the next value is taken inside each
    range bucket, and only the last row of each (key, bucket) group looks up
    the first value of the key's next bucket.  That lookup table has one row
    per (key, bucket) group, so even the largest key contributes at most one
    row per bucket to it.  ``(key, order)`` must be unique and ``order`` not NULL.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    laid_out = checkpointed(df.repartitionByRange(buckets, F.col(key).asc_nulls_first(), F.col(order).asc())
                              .withColumn("_bucket", F.spark_partition_id()))
    inside = laid_out.withColumn(
        "_next", F.lead(order).over(Window.partitionBy(key, "_bucket").orderBy(order)))
    firsts = laid_out.groupBy(key, "_bucket").agg(F.min(order).alias("_first"))
    edges = firsts.select(key, "_bucket",
                          F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_after"))
    last = inside.filter(F.col("_next").isNull()).drop("_next").alias("l")
    e = edges.alias("e")
    same_group = F.col(f"l.{key}").eqNullSafe(F.col(f"e.{key}")) & (F.col("l._bucket") == F.col("e._bucket"))
    last_rows = last.join(e, same_group, "left").select("l.*", F.col("e._after").alias("_next"))
    return inside.filter(F.col("_next").isNotNull()).unionByName(last_rows).drop("_bucket")


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, value: str, row_key: str,
          buckets: int | None = None) -> DataFrame:
    """Add to each of ``rows`` the ``value`` of its key's version in force at the time ``at`` (NULL when there is none).

    ``versions`` has the columns ``key``, ``at``, ``since`` and ``value``.  In force is the version with the
    greatest (``at``, ``since``) whose ``at`` is not after the row's.  A key with many rows or versions is not sent to
    one task: both are sorted together by key and time and cut into ranges.  Within a range the last version is carried
    forward; only the first key of a range can have begun before it, so what comes in from earlier ranges is at
    most one version for each range.  ``row_key`` is unique and splits rows of one key and time.
    """
    spark = rows.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    both = (versions.select(key, at, F.lit(False).alias("_is_row"), "since", value)
            .unionByName(rows.withColumn("_is_row", F.lit(True)), allowMissingColumns=True))
    order = [F.col(at).asc_nulls_first(), F.col("_is_row").asc(), F.col("since").asc_nulls_first(),
             F.col(row_key).asc_nulls_first()]
    laid_out = checkpointed(both.repartitionByRange(buckets, F.col(key).asc_nulls_first(), *order)
                                .withColumn("_bucket", F.spark_partition_id()))
    so_far = Window.partitionBy("_bucket", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = laid_out.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).filter("_is_row")

    last = (laid_out.groupBy(key, "_bucket")
            .agg(F.max(F.when(~F.col("_is_row"), F.struct(at, "since", value))).alias("_last")))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier)[value].alias("_carried"))
               .filter(F.col("_carried").isNotNull()))
    return (filled.join(F.broadcast(carried), [key, "_bucket"], "left")
            .withColumn(value, F.coalesce(value, "_carried"))
            .select(*rows.columns, value))
