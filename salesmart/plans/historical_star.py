"""The fact table against dimension history: each line with what was known of its customer and product on its order date.

Layout under the root, every table as ``<name>/version=<v>/``::

    customer_history, product_history   one row per key and change time, with validity intervals
    fact_orders                         the lines with the versions that they refer to
    lines_without_version               ids of lines that no version covers, for the data team to follow up
    _commits                            commit record of the whole version
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_date
from salesmart.functions.ordering import as_of, next_in_key
from salesmart.functions.reference_sql import with_lines
from salesmart.plans import versioned
from salesmart.plans.dimensions import customer_history
from salesmart.plans.model import current_lines
from salesmart.plans.warehouse import KeyCheckError, key_violations

_FACT = ["row_id", "order_date", "customer_id", "customer_valid_from", "segment", "product_id", "product_valid_from",
         "category", "sub_category", "sales", "profit"]

#: What a fact line refers to: dimension, its key, and the line's column with the version's start.
_REFERENCES = (("customer_history", "customer_id", "customer_valid_from"),
               ("product_history", "product_id", "product_valid_from"))


def product_history(listings: DataFrame) -> DataFrame:
    """One version per product and listing time, with ``valid_from``, ``valid_to`` and ``is_current``."""
    versions = listings.dropDuplicates(["product_id", "listed_at"])
    v = next_in_key(versions, "product_id", "listed_at")
    return v.select("product_id", "product_name", "category", "sub_category", F.col("listed_at").alias("valid_from"),
                    F.col("_next").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def _in_force(lines: DataFrame, history: DataFrame, key: str, value: str, *columns: str) -> DataFrame:
    """Add the version of ``history`` in force on ``order_date`` as the struct ``value``."""
    versions = history.select(key, utc_date("valid_from").alias("order_date"), F.col("valid_from").alias("since"),
                              F.struct("valid_from", *columns).alias(value))
    return as_of(lines, versions, key, "order_date", value, "row_id")


def historical_fact(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines with the customer's segment and the product's classification in force on the order date.

    A version counts from its whole first day (UTC).  Every line appears once; without a version in force
    its columns are NULL.
    """
    lines = lines.select("row_id", F.col("order_dt").alias("order_date"), "customer_id", "product_id", "sales", "profit")
    lines = _in_force(lines, customers, "customer_id", "customer", "segment")
    lines = _in_force(lines, products, "product_id", "product", "category", "sub_category")
    return lines.select(
        "row_id", "order_date", "customer_id", F.col("customer.valid_from").alias("customer_valid_from"), "customer.segment",
        "product_id", F.col("product.valid_from").alias("product_valid_from"), "product.category", "product.sub_category",
        "sales", "profit").select(*_FACT)


def dangling_references(fact: DataFrame, history: DataFrame, key: str, valid_from: str) -> int:
    """Number of versions that fact lines refer to and that ``history`` does not have exactly once."""
    used = fact.filter(F.col(valid_from).isNotNull()).select(key, F.col(valid_from).alias("valid_from")).distinct()
    once = history.groupBy(key, "valid_from").agg(F.count(F.lit(1)).alias("n")).filter("n = 1")
    return used.join(once, [key, "valid_from"], "left_anti").count()


def lines_without_version(fact: DataFrame) -> DataFrame:
    """``row_id``, ``key_column`` and ``key_value`` of lines whose customer or product has no version in force."""
    pairs = [F.struct(F.lit(key).alias("key_column"), F.col(key).alias("key_value"), F.col(valid_from).alias("valid_from"))
             for _, key, valid_from in _REFERENCES]
    return (fact.select("row_id", F.inline(F.array(*pairs)))
                .filter("key_value IS NOT NULL AND valid_from IS NULL").drop("valid_from"))


def build_historical_star(raw: DataFrame, customer_updates: DataFrame, product_listings: DataFrame, root: str) -> DataFrame:
    """Build, check and publish the fact table and both histories; returns the fact table.

    Raises ``KeyCheckError`` and publishes nothing when row_ids repeat, or a line refers to a version that is
    missing or stored twice.
    """
    spark = raw.sparkSession
    version = versioned.next_version(spark, root)

    def write(name: str, table: DataFrame) -> DataFrame:
        versioned.write_version(table, f"{root}/{name}", version)
        return versioned.read_version(spark, f"{root}/{name}", version)

    histories = {"customer_history": write("customer_history", customer_history(customer_updates)),
                 "product_history": write("product_history", product_history(product_listings))}
    fact = write("fact_orders", historical_fact(current_lines(raw), *histories.values()))
    if bad := key_violations(fact, ["row_id"]):
        raise KeyCheckError(f"fact_orders: {bad} values of row_id are NULL or repeated; version {version} not published")
    for name, key, valid_from in _REFERENCES:
        if bad := dangling_references(fact, histories[name], key, valid_from):
            raise KeyCheckError(f"fact_orders: {bad} versions of {key} are not once in {name}; version {version} not published")
    write("lines_without_version", lines_without_version(fact))
    versioned.commit(spark, root, version, "historical star")
    return fact


BUILD_HISTORICAL_STAR_SQL = with_lines("""
WITH customers AS (
    SELECT * FROM customer_updates QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at ORDER BY customer_name DESC NULLS LAST, segment DESC NULLS LAST) = 1
),
with_customer AS (
    SELECT l.row_id, l.order_dt, l.customer_id, l.product_id, l.sales, l.profit, c.changed_at AS customer_valid_from, c.segment
    FROM lines l LEFT JOIN customers c ON c.customer_id = l.customer_id AND c.changed_at::DATE <= l.order_dt
    QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY c.changed_at DESC NULLS LAST) = 1
)
SELECT l.row_id, l.order_dt AS order_date, l.customer_id, l.customer_valid_from, l.segment,
       l.product_id, p.listed_at AS product_valid_from, p.category, p.sub_category, l.sales, l.profit
FROM with_customer l LEFT JOIN product_listings p ON p.product_id = l.product_id AND p.listed_at::DATE <= l.order_dt
QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY p.listed_at DESC NULLS LAST) = 1""")
