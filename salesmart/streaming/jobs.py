"""Structured Streaming jobs that keep warehouse tables current as drops arrive.

Each job reads new files of a table as a stream and applies every micro-batch
with ``foreachBatch`` to a versioned table, always as its next version, so
a stream can go on from a batch load or from another stream's table.  The commit
names the streaming query and the batch; one that is redone after a stop is
skipped if it was committed, so no line is lost or doubled.
All upserts compare change times (``loaded_at``, ``changed_at``), never
arrival order, so late files and out-of-order feeds give the same final table.

``run_to_completion`` uses ``Trigger.AvailableNow``: process everything that
is there, in bounded micro-batches, then stop.  The same jobs run as
long-lived streams with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_mdy
from salesmart.plans import versioned
from salesmart.plans.dimensions import store_customer_current
from salesmart.plans.fact_store import fact_table, merge_deliveries
from salesmart.plans.monthly import monthly_report, monthly_totals
from salesmart.sources.tables import CUSTOMER_UPDATES_SCHEMA, ORDER_LINES_SCHEMA


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_completion(stream: DataFrame, handle_batch, checkpoint: str, name: str) -> None:
    """Run ``handle_batch(batch_df, batch_id)`` over everything available now, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_merges(stream: DataFrame, merge, root: str, checkpoint: str, name: str) -> None:
    """Run ``merge(batch, note)`` over everything available now; a batch committed at ``root`` before is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        note = versioned.stream_batch_note(batch.sparkSession, checkpoint, batch_id)
        if not versioned.is_committed(batch.sparkSession, root, note):
            merge(batch, note)

    run_to_completion(stream, apply, checkpoint, name)


def stream_fact_orders(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Upsert order lines from a stream into the fact table by row_id; returns the fact table."""
    run_merges(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files),
               lambda batch, note: merge_deliveries(batch, root, note), root, checkpoint, "fact_orders_upsert")
    return fact_table(spark, root)


def stream_monthly_revenue(spark: SparkSession, source: str, root: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Monthly revenue maintained from a stream of order lines, restatements and late lines included."""
    months = monthly_totals(spark, root)
    run_merges(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files),
               lambda batch, note: merge_deliveries(batch, root, note, derived=months), root, checkpoint, "monthly_revenue")
    return monthly_report(spark, root).select("order_month", "monthly_sales")


_DELIVERY_SCHEMA = ("source_file string, row_id long, loaded_at timestamp, copies long, bad_date boolean, "
                    "null_key boolean, null_sales boolean")
_AUDIT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    *(T.StructField(f"{name}_count", T.LongType()) for name in ("row", "repeat", "bad_date", "null_key", "null_sales")),
    T.StructField("first_loaded_at", T.TimestampType())])


def audited_deliveries(batch: DataFrame) -> DataFrame:
    """Per delivery of a line (``source_file, row_id, loaded_at``): its copies in the batch and what is wrong with it."""
    null_key = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull()
    return batch.groupBy("source_file", "row_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max(parse_mdy("order_date").isNull()).alias("bad_date"),
        F.max(null_key).alias("null_key"), F.max(F.col("sales").isNull()).alias("null_sales"))


def drop_audit(deliveries: DataFrame) -> DataFrame:
    """Per source file: rows, exact repeats, bad dates, missing keys and sales, first load.

    Copies of one delivery can arrive in several batches, so they are brought
    together before repeats are counted.  Deliveries are dealt out one by one first, so
    that no task groups a whole file, however large.
    """
    flags, delivery = ("bad_date", "null_key", "null_sales"), ("source_file", "row_id", "loaded_at")
    whole = deliveries.repartition(*delivery).groupBy(*delivery).agg(
        F.sum("copies").alias("copies"), *[F.max(flag).alias(flag) for flag in flags])
    return whole.groupBy("source_file").agg(
        F.sum("copies").alias("row_count"), (F.sum("copies") - F.count(F.lit(1))).alias("repeat_count"),
        *[F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0)).alias(f"{flag}_count") for flag in flags],
        F.min("loaded_at").alias("first_loaded_at"))


def stream_drop_audit(spark: SparkSession, source: str, root: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Audit each file drop as it arrives; returns the audit table (one row per source file).

    The deliveries of each batch are kept by month of their load, because copies of one can arrive in several batches.  Only
    the files that a batch brings are counted again; the audit of the others is carried over.
    """

    def merge(batch: DataFrame, note: str) -> None:
        # One folder per query and batch: a redone batch replaces its own, never another stream's.
        folder = f"{root}/deliveries/batch={note.replace(' ', '-')}"
        month = F.date_format("loaded_at", "yyyy-MM")
        (audited_deliveries(batch).withColumn("month", month).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(folder))
        months = [row.month for row in batch.select(month.alias("month")).distinct().collect()]
        # One row per file.  A join that shuffles would gather all deliveries of a file in one task.
        files = F.broadcast(batch.select("source_file").distinct())
        kept = (spark.read.schema(f"{_DELIVERY_SCHEMA}, month string").parquet(f"{root}/deliveries")
                .filter(F.col("month").isin(months)).join(files, "source_file", "left_semi"))
        stored = versioned.read_version(spark, f"{root}/audit", schema=_AUDIT_SCHEMA)
        audit = drop_audit(kept)
        if stored is not None:
            audit = audit.unionByName(stored.join(files, "source_file", "left_anti"))
        versioned.replace_table(audit.coalesce(1), f"{root}/audit", note)

    run_merges(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files), merge, f"{root}/audit", checkpoint, "drop_audit")
    audit = versioned.read_version(spark, f"{root}/audit", schema=_AUDIT_SCHEMA)
    return spark.createDataFrame([], _AUDIT_SCHEMA) if audit is None else audit


def stream_customer_current(spark: SparkSession, source: str, root: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Current customer table upserted from the change feed read as a stream."""
    run_merges(read_stream(spark, source, CUSTOMER_UPDATES_SCHEMA, max_files),
               lambda batch, note: store_customer_current(batch, root, note), root, checkpoint, "customer_current")
    table = versioned.read_version(spark, root, schema=CUSTOMER_UPDATES_SCHEMA)
    return spark.createDataFrame([], CUSTOMER_UPDATES_SCHEMA) if table is None else table


STREAM_DROP_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS row_count, (sum(copies) - count(*))::BIGINT AS repeat_count,
       sum(CASE WHEN CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN try_strptime(order_date, '%m/%d/%Y')::DATE END IS NULL
                THEN copies ELSE 0 END)::BIGINT AS bad_date_count,
       sum(CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN copies ELSE 0 END)::BIGINT
           AS null_key_count,
       sum(CASE WHEN sales IS NULL THEN copies ELSE 0 END)::BIGINT AS null_sales_count,
       min(loaded_at) AS first_loaded_at
FROM d GROUP BY source_file"""
