"""Customer and product dimensions from their change feeds: history and current state.

Change rows are ordered per key by their change time; among different rows
with the same key and time the greatest name wins, then the greatest segment
(binary order, NULL lowest), so the result never depends on arrival order.
Merging new changes into the stored history rebuilds only the customers the
changes touch and carries the other rows over.  Every merge writes one new version of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import next_in_key
from salesmart.plans import versioned
from salesmart.sources.tables import CUSTOMER_UPDATES_SCHEMA, PRODUCT_LISTINGS_SCHEMA

_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "changed_at"]
_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category", "listed_at"]


def _customer_order():
    return [F.col("changed_at").desc(), F.col("customer_name").desc_nulls_last(),
            F.col("segment").desc_nulls_last()]


def customer_versions(changes: DataFrame) -> DataFrame:
    """One change row per (customer_id, changed_at), resolving same-time conflicts."""
    w = Window.partitionBy("customer_id", "changed_at").orderBy(*_customer_order()[1:])
    return (changes.select(*_CUSTOMER_COLUMNS)
                   .withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick"))


def customer_history(changes: DataFrame) -> DataFrame:
    """Full history: one version per customer and change time, with ``valid_from``/``valid_to``/``is_current``.

    ``valid_to`` is the customer's next change time.  It is found in range
    buckets of (customer, time) rather than one window per customer, so a
    customer with a very long history is spread over many tasks.
    """
    v = next_in_key(customer_versions(changes), "customer_id", "changed_at")
    return v.select("customer_id", "customer_name", "segment", F.col("changed_at").alias("valid_from"),
                    F.col("_next").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def customer_current(changes: DataFrame) -> DataFrame:
    """Latest name and segment per customer (the current rows of the history)."""
    w = Window.partitionBy("customer_id").orderBy(*_customer_order())
    return (changes.select(*_CUSTOMER_COLUMNS)
                   .withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick"))


def product_listing_current(listings: DataFrame) -> DataFrame:
    """Latest listing per product (rows equal in product_id and listed_at are copies)."""
    w = Window.partitionBy("product_id").orderBy(F.col("listed_at").desc())
    return (listings.select(*_PRODUCT_COLUMNS)
                    .withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick"))


def _history_as_changes(history: DataFrame) -> DataFrame:
    return history.select("customer_id", "customer_name", "segment", F.col("valid_from").alias("changed_at"))


def merge_customer_history(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New history after adding ``changes``: touched customers are rebuilt, others kept as stored."""
    if stored is None:
        return customer_history(changes)
    touched = changes.select("customer_id").distinct()
    kept = stored.join(touched, "customer_id", "left_anti")
    rebuilt = customer_history(
        _history_as_changes(stored.join(touched, "customer_id", "left_semi"))
        .unionByName(changes.select(*_CUSTOMER_COLUMNS)))
    return kept.unionByName(rebuilt)


def store_customer_history(changes: DataFrame, root: str) -> DataFrame:
    """Merge the feed into the stored history at ``root`` (a new committed version) and return it."""
    spark = changes.sparkSession
    stored = versioned.read_version(spark, root)
    merged = merge_customer_history(stored, changes)
    version = versioned.replace_table(merged, root, "customer history")
    return versioned.read_version(spark, root, version)


def _merge_current(changes: DataFrame, root: str, schema: T.StructType, pick, note: str) -> DataFrame:
    spark = changes.sparkSession
    stored = versioned.read_version(spark, root, schema=schema)
    rows = changes.select(*schema.names)
    version = versioned.replace_table(pick(rows if stored is None else stored.unionByName(rows)), root, note)
    return versioned.read_version(spark, root, version, schema)


def store_customer_current(changes: DataFrame, root: str, note: str = "customers") -> DataFrame:
    """Upsert the feed into the current customer table at ``root`` (a new committed version) and return it."""
    return _merge_current(changes, root, CUSTOMER_UPDATES_SCHEMA, customer_current, note)


def store_product_listing_current(listings: DataFrame, root: str, note: str = "listings") -> DataFrame:
    """Upsert listings into the current catalog at ``root`` (a new committed version) and return it."""
    return _merge_current(listings, root, PRODUCT_LISTINGS_SCHEMA, product_listing_current, note)


_CUSTOMER_VERSIONS_SQL = """
v AS (
    SELECT customer_id, customer_name, segment, changed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at
                                       ORDER BY customer_name DESC NULLS LAST, segment DESC NULLS LAST) AS rn
          FROM customer_updates) t
    WHERE rn = 1
)"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_CUSTOMER_VERSIONS_SQL.strip()}
SELECT customer_id, customer_name, segment, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) IS NULL AS is_current
FROM v"""

CUSTOMER_CURRENT_SQL = f"""
WITH {_CUSTOMER_VERSIONS_SQL.strip()}
SELECT customer_id, customer_name, segment, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC) AS rn FROM v) t
WHERE rn = 1"""

STREAM_CUSTOMER_CURRENT_SQL = CUSTOMER_CURRENT_SQL

PRODUCT_LISTING_CURRENT_SQL = """
SELECT product_id, product_name, category, sub_category, listed_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY listed_at DESC) AS rn
      FROM product_listings) t
WHERE rn = 1"""
