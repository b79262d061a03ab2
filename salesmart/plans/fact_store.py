"""The fact table kept current by row_id: upserts from drops and streams.

Each row_id holds its latest delivery (greatest ``loaded_at``).  A merge picks the latest of
the stored and the new deliveries of each row_id and writes the whole table as a new version, with the drops
applied so far and whatever is derived from it; all of them become visible with one commit.  A merge redone
after a stop starts from the version before.  Merging a delivery twice changes nothing, since equal
deliveries are copies, so drops are neither lost nor doubled.

Layout under the root::

    deliveries/version=<v>/   the latest delivery of each row_id, invalid order dates included (as NULL)
    drops/version=<v>/        source files applied so far
    _commits/version=<v>/     commit record of v
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_mdy
from salesmart.plans import versioned
from salesmart.plans.model import latest_per_key
from salesmart.plans.storage import checkpointed

FACT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", T.DecimalType(18, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("profit", T.DecimalType(18, 4)),
    T.StructField("region", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
DROPS_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])

#: Further tables of a version, by name, from the stored and the new deliveries.
Derived = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def delivery_rows(raw: DataFrame) -> DataFrame:
    """Raw deliveries in fact form: dates parsed (NULL when invalid), other columns copied."""
    return raw.select(
        "row_id", "order_id", parse_mdy("order_date").alias("order_date"),
        parse_mdy("ship_date").alias("ship_date"), "ship_mode", "customer_id", "product_id",
        "sales", "quantity", "discount", "profit", "region", "loaded_at")


def stored_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored delivery of each row_id, also those without a valid order date."""
    return versioned.stored_table(spark, root, "deliveries", FACT_SCHEMA)


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: one row per row_id whose latest delivery has a valid order date."""
    return stored_deliveries(spark, root).filter(F.col("order_date").isNotNull())


def merge_deliveries(raw: DataFrame, root: str, note: str = "merge", drops: DataFrame | None = None,
                     derived: Derived | None = None) -> int:
    """Merge raw deliveries into the table at ``root`` as its next version; returns the version.

    ``drops`` names the source files that are thereby applied.
    """
    spark = raw.sparkSession
    version = versioned.next_version(spark, root)
    stored, new = stored_deliveries(spark, root), delivery_rows(raw)
    tables = {"deliveries": latest_per_key(stored.unionByName(new), "row_id", "loaded_at")}
    applied = versioned.stored_table(spark, root, "drops", DROPS_SCHEMA)
    tables["drops"] = (applied if drops is None else applied.unionByName(drops.select("source_file"))).coalesce(1)
    if derived is not None:
        tables |= derived(stored, new)
    for name, table in tables.items():
        versioned.write_version(table, f"{root}/{name}", version)
    versioned.commit(spark, root, version, note)
    return version


def pending_drops(raw: DataFrame, root: str, n_batches: int) -> DataFrame:
    """Source files not yet applied (``source_file``), dealt in order of their first load to merges (``part``, from 1)."""
    applied = versioned.stored_table(raw.sparkSession, root, "drops", DROPS_SCHEMA)
    drops = (raw.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
             .join(applied, "source_file", "left_anti"))
    part = F.ntile(max(n_batches, 1)).over(Window.orderBy("first_loaded_at", "source_file"))
    return checkpointed(drops.select("source_file", part.alias("part")))


def upsert_drops(raw: DataFrame, root: str, n_batches: int = 1, derived: Derived | None = None) -> DataFrame:
    """Apply every pending drop of ``raw``, in load order, in ``n_batches`` merges; returns the fact table.

    Applying consecutive drops together equals applying them one by one, because the later delivery of a
    row_id always wins.
    """
    pending = pending_drops(raw, root, n_batches)
    for part in range(1, (pending.agg(F.max("part")).first()[0] or 0) + 1):
        drops = pending.filter(F.col("part") == part)
        merge_deliveries(raw.join(drops, "source_file", "left_semi"), root, "drops", drops, derived)
    return fact_table(raw.sparkSession, root)


_VALID = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
          "THEN try_strptime({c}, '%m/%d/%Y')::DATE END")

UPSERT_FACT_ORDERS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM order_lines
)
SELECT row_id, order_id, {_VALID.format(c='order_date')} AS order_date,
       {_VALID.format(c='ship_date')} AS ship_date, ship_mode, customer_id, product_id,
       sales, quantity, discount, profit, region, loaded_at
FROM ranked WHERE rn = 1 AND {_VALID.format(c='order_date')} IS NOT NULL"""

STREAM_FACT_ORDERS_SQL = UPSERT_FACT_ORDERS_SQL
