"""The nightly load: apply new file drops to the warehouse and log what each of them changed.

Every line's deliveries are replayed in the order they were loaded, those of its new drops after
the state that is stored, in one sort per row_id.  A load writes a new version of each
table and commits it last.  A stopped load leaves the version before in place, and the next one does it
again; a drop that is in the log is never applied twice.

Layout under the warehouse root::

    deliveries/version=<v>/   what the load replayed; the latest ones (``is_latest``) are the state for the next load
    rejects/version=<v>/      this load's rejected deliveries with their reasons
    load_log/version=<v>/     one row for each drop that was ever applied
    withdrawn/version=<v>/    drops that were taken back
    fact_orders, dim_customers, dim_products, dim_locations, _commits   as in ``salesmart.plans.warehouse``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_mdy
from salesmart.plans import versioned
from salesmart.plans.model import latest_per_key
from salesmart.plans.storage import checkpointed
from salesmart.plans.warehouse import is_line, reject_reasons, write_star
from salesmart.sources.tables import ORDER_LINES_SCHEMA

LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), *(T.StructField(name, T.LongType()) for name in (
    "row_count", "repeat_count", "rejected_count", "inserted_count", "updated_count", "removed_count"))])

WITHDRAWN_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])

#: Up to so many row_ids are broadcast; only for a drop with more of them are lines shuffled.
MOST_SENT_IDS = 1_000_000

_DELIVERIES_SCHEMA = T.StructType([*ORDER_LINES_SCHEMA.fields, T.StructField("outcome", T.StringType()),
                                   T.StructField("is_latest", T.BooleanType())])


def replay(deliveries: DataFrame, stored: DataFrame, id_limit: int = 50) -> DataFrame:
    """Every row with its ``outcome`` and whether it is its line's latest state (``is_latest``).

    ``stored`` has at most one row per row_id, the latest delivery so far, valid or not; its outcome is
    ``stored``.  A new delivery is ``inserted`` or ``updated`` when it is a valid line, ``removed`` when it is not
    and takes a line away, and ``rejected`` when there was none.  A copy of a delivery, or one that is no newer than
    the stored state, changes nothing and is a ``repeat``.
    """
    rows = (stored.withColumn("is_new", F.lit(False)).unionByName(deliveries.withColumn("is_new", F.lit(True)))
            .withColumn("valid", is_line(id_limit)))
    # One order for both windows, so that rows are sorted once.
    in_order = Window.partitionBy("row_id").orderBy("loaded_at", "is_new")
    line = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({
        "stored_at": F.max(F.when(~F.col("is_new"), F.col("loaded_at"))).over(line),
        "last_at": F.max("loaded_at").over(line),
        "before_at": F.lag("loaded_at").over(in_order),
        "had_line": F.coalesce(F.lag("valid").over(in_order), F.lit(False))})
    repeat = ((F.col("loaded_at") == F.col("before_at")) | (F.col("loaded_at") <= F.col("stored_at")))
    outcome = (F.when(~F.col("is_new"), "stored").when(repeat, "repeat")
               .when(F.col("valid"), F.when(F.col("had_line"), "updated").otherwise("inserted"))
               .otherwise(F.when(F.col("had_line"), "removed").otherwise("rejected")))
    return rows.select(*ORDER_LINES_SCHEMA.names, outcome.alias("outcome"),
                       ((F.col("loaded_at") == F.col("last_at")) & (outcome != "repeat")).alias("is_latest"))


def drop_log(drops: DataFrame, replayed: DataFrame) -> DataFrame:
    """One row per drop of ``drops`` (``source_file``, ``row_count``) with the outcomes of its deliveries."""
    def having(*outcomes: str):
        return F.count_if(F.col("outcome").isin(*outcomes))

    counted = replayed.filter("outcome <> 'stored'").groupBy("source_file").agg(
        having("rejected", "removed").alias("rejected_count"), having("inserted").alias("inserted_count"),
        having("updated").alias("updated_count"), having("removed").alias("removed_count"))
    log = drops.join(counted, "source_file", "left").na.fill(0)
    return log.withColumn("repeat_count", F.col("row_count") - F.col("rejected_count") - F.col("inserted_count")
                          - F.col("updated_count")).select(*LOG_SCHEMA.names)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """What every applied drop changed, as of the last committed load."""
    return versioned.stored_table(spark, root, "load_log", LOG_SCHEMA)


def _write_star(deliveries: DataFrame, root: str, version: int, id_limit: int = 50) -> None:
    lines = deliveries.filter(F.col("is_latest") & is_line(id_limit)).withColumn("order_dt", parse_mdy("order_date"))
    write_star(lines, root, version)


def not_in_drops(raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Rows of ``raw`` from other drops than ``drops``, which has one row each and is broadcast, so ``raw`` stays where it is."""
    return raw.join(F.broadcast(drops.select("source_file")), "source_file", "left_anti")


def load_daily_drops(raw: DataFrame, root: str, id_limit: int = 50) -> DataFrame:
    """Apply the drops of ``raw`` that are not in the log yet, publish the warehouse, and return the whole log.

    The log has one row per ``source_file``: ``row_count`` is ``repeat_count`` + ``rejected_count`` +
    ``inserted_count`` + ``updated_count``, and ``removed_count`` tells how many rejected deliveries took a line away.
    Inserted less removed ones, over all drops, is the number of rows of the fact table.  Drops are applied
    together: the outcome is that of one after the other.  Raises ``KeyCheckError`` and publishes
    nothing when a key of the new tables is NULL, repeated or unknown.
    """
    spark = raw.sparkSession
    known = load_log(spark, root)
    pending = not_in_drops(raw, known)
    drops = pending.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    if drops.isEmpty():
        return known
    version = versioned.next_version(spark, root)
    stored = versioned.stored_table(spark, root, "deliveries", _DELIVERIES_SCHEMA).filter("is_latest")
    replayed = replay(pending, stored.select(*ORDER_LINES_SCHEMA.names), id_limit).filter("outcome <> 'repeat'")
    # Not partitioned by is_latest: that would sort all rows again.
    versioned.write_version(replayed, f"{root}/deliveries", version)
    replayed = versioned.read_version(spark, f"{root}/deliveries", version, _DELIVERIES_SCHEMA)

    rejected = replayed.filter(F.col("outcome").isin("rejected", "removed"))
    versioned.write_version(reject_reasons(rejected, id_limit), f"{root}/rejects", version)
    versioned.write_version(known.unionByName(drop_log(drops, replayed)).coalesce(1), f"{root}/load_log", version)
    versioned.write_version(versioned.stored_table(spark, root, "withdrawn", WITHDRAWN_SCHEMA).coalesce(1),
                            f"{root}/withdrawn", version)
    _write_star(replayed, root, version, id_limit)
    versioned.commit(spark, root, version, "daily load")
    return load_log(spark, root)


def rejected_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rejected deliveries of all committed loads: ``row_id``, ``loaded_at``, ``source_file`` and ``reason``."""
    versions = versioned.committed_versions(spark, root)
    return spark.read.parquet(f"{root}/rejects").join(versions.select("version"), "version", "left_semi").drop("version")


def largest_drop(raw: DataFrame) -> str | None:
    """The drop with the most rows; at a tie the greatest name."""
    row = raw.groupBy("source_file").count().orderBy(F.desc("count"), F.desc("source_file")).first()
    return row["source_file"] if row else None


def to_join_lines(ids: DataFrame) -> DataFrame:
    """``ids`` for a join with lines: up to ``MOST_SENT_IDS`` are broadcast, so the lines stay where they are."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids


def withdraw_drop(raw: DataFrame, root: str, source_file: str) -> DataFrame:
    """Undo a faulty drop: publish the warehouse as if it had never come, and tell what that does to its lines.

    ``raw`` has the deliveries of all drops applied so far.  Each line of the drop falls back to its latest delivery
    from another applied drop; other lines stay.  The drop is recorded as withdrawn, so a later load leaves it out.  All of this
    becomes visible with one commit; after a stop the drop is still there as a whole.  Withdrawing it again changes nothing.

    Returns ``row_id``, ``outcome``, ``sales_before`` and ``sales_after`` for each line of the drop.  A line is
    ``removed`` when it had no other delivery, ``returned`` when the drop had removed it, ``restored`` when an older
    delivery is back, ``unchanged`` when a later one holds, and ``absent`` when there was none before or after.
    """
    spark = raw.sparkSession
    log = load_log(spark, root)
    gone = versioned.stored_table(spark, root, "withdrawn", WITHDRAWN_SCHEMA)
    mine = F.col("source_file") == F.lit(source_file)
    ids = checkpointed(raw.filter(mine).select("row_id").distinct())
    sent_ids = to_join_lines(ids)
    deliveries = not_in_drops(raw, gone.filter(~mine)).join(sent_ids, "row_id", "left_semi")
    affected = not_in_drops(deliveries, gone).join(F.broadcast(log.select("source_file")), "source_file", "left_semi")

    def state(rows: DataFrame, name: str) -> DataFrame:
        latest = latest_per_key(rows, "row_id", "loaded_at").filter(parse_mdy("order_date").isNotNull())
        return latest.select("row_id", F.struct("loaded_at", "sales").alias(name))

    # With the drop, also when it was withdrawn before.
    before = state(deliveries, "before")
    after = state(affected.filter(~mine), "after")
    outcome = (F.when(F.col("before").isNull() & F.col("after").isNull(), "absent").when(F.col("after").isNull(), "removed")
               .when(F.col("before").isNull(), "returned")
               .when(F.col("before.loaded_at") == F.col("after.loaded_at"), "unchanged").otherwise("restored"))
    result = checkpointed(ids.join(before, "row_id", "left").join(after, "row_id", "left").select(
        "row_id", outcome.alias("outcome"), F.col("before.sales").alias("sales_before"), F.col("after.sales").alias("sales_after")))
    if not gone.filter(mine).isEmpty():
        return result

    version = versioned.next_version(spark, root)
    stored = versioned.stored_table(spark, root, "deliveries", _DELIVERIES_SCHEMA).filter("is_latest")
    fallen_back = latest_per_key(affected.filter(~mine), "row_id", "loaded_at").select(
        *ORDER_LINES_SCHEMA.names, F.lit("stored").alias("outcome"), F.lit(True).alias("is_latest"))
    states = stored.join(sent_ids, "row_id", "left_anti").unionByName(fallen_back)
    versioned.write_version(states, f"{root}/deliveries", version)
    versioned.write_version(log.coalesce(1), f"{root}/load_log", version)
    versioned.write_version(gone.unionByName(spark.createDataFrame([(source_file,)], WITHDRAWN_SCHEMA)).coalesce(1),
                            f"{root}/withdrawn", version)
    _write_star(versioned.read_version(spark, f"{root}/deliveries", version, _DELIVERIES_SCHEMA), root, version)
    versioned.commit(spark, root, version, "withdrawal")
    return result


LOAD_DAILY_DROPS_SQL = """
WITH copies AS (SELECT source_file, count(*) AS row_count FROM order_lines GROUP BY source_file),
deliveries AS (
    SELECT DISTINCT source_file, row_id, loaded_at,
           coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(order_date, '%m/%d/%Y') END IS NOT NULL
                    AND coalesce(length(order_id) <= 50, true) AND coalesce(length(customer_id) <= 50, true)
                    AND coalesce(length(product_id) <= 50, true), false) AS valid
    FROM order_lines
),
replayed AS (
    SELECT *, coalesce(lag(valid) OVER (PARTITION BY row_id ORDER BY loaded_at), false) AS had_line FROM deliveries
)
SELECT source_file, any_value(c.row_count)::BIGINT AS row_count, (any_value(c.row_count) - count(*))::BIGINT AS repeat_count,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected_count,
       count(*) FILTER (WHERE valid AND NOT had_line)::BIGINT AS inserted_count,
       count(*) FILTER (WHERE valid AND had_line)::BIGINT AS updated_count,
       count(*) FILTER (WHERE NOT valid AND had_line)::BIGINT AS removed_count
FROM replayed JOIN copies c USING (source_file) GROUP BY source_file"""

WITHDRAW_DROP_SQL = """
WITH d AS (SELECT source_file FROM order_lines GROUP BY source_file ORDER BY count(*) DESC, source_file DESC LIMIT 1),
mine AS (SELECT DISTINCT row_id FROM order_lines WHERE source_file = (FROM d)),
latest AS (
    SELECT row_id, part, arg_max(struct_pack(day := order_date, sales := sales), loaded_at) AS x, max(loaded_at) AS loaded_at
    FROM order_lines, (VALUES ('before'), ('after')) v(part)
    WHERE row_id IN (FROM mine) AND (part = 'before' OR source_file <> (FROM d)) GROUP BY row_id, part
),
lines AS (SELECT * FROM latest WHERE regexp_full_match(x.day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(x.day, '%m/%d/%Y') IS NOT NULL)
SELECT m.row_id, CASE WHEN b.row_id IS NULL AND a.row_id IS NULL THEN 'absent' WHEN a.row_id IS NULL THEN 'removed'
                      WHEN b.row_id IS NULL THEN 'returned' WHEN a.loaded_at = b.loaded_at THEN 'unchanged' ELSE 'restored' END AS outcome,
       b.x.sales AS sales_before, a.x.sales AS sales_after
FROM mine m LEFT JOIN lines b ON b.row_id = m.row_id AND b.part = 'before' LEFT JOIN lines a ON a.row_id = m.row_id AND a.part = 'after'"""
