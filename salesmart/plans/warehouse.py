"""Warehouse build: stage raw deliveries, quarantine bad lines, derive and publish the star.

A build writes every table of one warehouse version, checks the keys of the
written tables, and only then commits the version, so readers never see a
half-built star and a failed key check publishes nothing.  A rerun writes and
commits a new version that replaces the old one; it never appends.

Layout under the warehouse root::

    quarantine/version=<v>/      rejected row_ids with their reasons
    fact_orders/version=<v>/order_year=<y>/   fact lines, partitioned by order year
    dim_customers/version=<v>/   dim_products/..  dim_locations/..
    _commits/version=<v>/        commit record of the whole version
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_mdy
from salesmart.operators.quality import ID_COLUMNS, invalid_line_reasons
from salesmart.plans import versioned
from salesmart.plans.model import (customer_attributes, fact_rows, latest_deliveries, location_rows,
                                   product_attributes)
from salesmart.plans.storage import scratch_dir

STAR_TABLES = ("fact_orders", "dim_customers", "dim_products", "dim_locations")
STAR_KEYS = {"fact_orders": ["row_id"], "dim_customers": ["customer_id"], "dim_products": ["product_id"]}
FACT_REFERENCES = {"customer_id": "dim_customers", "product_id": "dim_products"}


class KeyCheckError(RuntimeError):
    """A published table would have a NULL or repeated key, or a key that its dimension lacks."""


def staged_typed_lines(raw: DataFrame) -> DataFrame:
    """Typed staging rows: every raw row, both dates parsed (NULL when invalid), plus ``order_date_valid``."""
    return raw.select(
        "row_id", "order_id", parse_mdy("order_date").alias("order_date"),
        parse_mdy("ship_date").alias("ship_date"), "ship_mode", "customer_id", "product_id",
        "sales", "quantity", "discount", "profit", "region", "loaded_at", "source_file",
        parse_mdy("order_date").isNotNull().alias("order_date_valid"))


def is_line(id_limit: int = 50) -> Column:
    """Whether a delivery makes a warehouse line: a valid order date, and no id longer than ``id_limit`` characters."""
    ok = parse_mdy("order_date").isNotNull()
    for c in ID_COLUMNS:
        ok = ok & F.coalesce(F.length(c) <= id_limit, F.lit(True))
    return ok


def reject_reasons(rejected: DataFrame, id_limit: int = 50) -> DataFrame:
    """Why deliveries are no lines (see ``is_line``): one row per delivery and reason."""
    return invalid_line_reasons(rejected, id_limit).filter(F.col("reason") != "bad_ship_date")


def star_tables(lines: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact_orders": fact_rows(lines),
        "dim_customers": customer_attributes(lines),
        "dim_products": product_attributes(lines),
        "dim_locations": location_rows(lines),
    }


def key_violations(df: DataFrame, keys: list[str]) -> int:
    """Number of key values that are NULL or repeated (0 for a valid key)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("has_null"))
              .filter((F.col("n") > 1) | F.col("has_null")).count())


def unknown_keys(fact: DataFrame, dimension: DataFrame, key: str) -> int:
    """Number of different ``key`` values of the fact table that the dimension doesn't have; NULL refers to nothing."""
    used = fact.filter(F.col(key).isNotNull()).select(key).distinct()
    return used.join(dimension.select(key), key, "left_anti").count()


def write_star(lines: DataFrame, warehouse_root: str, version: int) -> None:
    """Write the star's tables as ``version`` and check their keys; the caller commits the version.

    Raises ``KeyCheckError`` when a key is NULL, repeated or missing in its dimension.
    """
    spark = lines.sparkSession
    for name, df in star_tables(lines).items():
        if name == "fact_orders":
            # Partitioned by order year, so readers of a year slice skip the other
            # files.  Each task writes the lines it reads, one file per year: moving
            # lines of a year together would shuffle the whole table once more.
            fact = df.withColumn("order_year", F.year("order_date"))
            versioned.write_version(fact, f"{warehouse_root}/{name}", version, partition_by=["order_year"])
        else:
            versioned.write_version(df, f"{warehouse_root}/{name}", version)
    written = {name: spark.read.parquet(f"{warehouse_root}/{name}/version={version}") for name in STAR_KEYS}
    for name, keys in STAR_KEYS.items():
        if bad := key_violations(written[name], keys):
            raise KeyCheckError(f"{name}: {bad} values of key {keys} are NULL or repeated; version {version} not published")
    for key, name in FACT_REFERENCES.items():
        if bad := unknown_keys(written["fact_orders"], written[name], key):
            raise KeyCheckError(f"fact_orders: {bad} values of {key} are not in {name}; version {version} not published")


def build_star_schema(raw: DataFrame, warehouse_root: str, id_limit: int = 50) -> int:
    """Build, check and publish one warehouse version from raw deliveries; returns the version.

    The latest delivery of each row_id is picked once and kept in a scratch folder until the version is
    committed.  Raises ``KeyCheckError`` (and commits nothing) when a key check fails.
    """
    spark = raw.sparkSession
    version = versioned.next_version(spark, warehouse_root)
    with scratch_dir(spark, "latest_deliveries") as scratch:
        picked = latest_deliveries(raw).withColumn("is_line", is_line(id_limit))
        picked.write.partitionBy("is_line").parquet(scratch)
        latest = spark.read.schema(picked.schema).parquet(scratch)
        rejects = reject_reasons(latest.filter(~F.col("is_line")), id_limit)
        versioned.write_version(rejects, f"{warehouse_root}/quarantine", version)
        write_star(latest.filter("is_line"), warehouse_root, version)
    versioned.commit(spark, warehouse_root, version, "star schema")
    return version


def published_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """A table of the latest published warehouse version."""
    version = versioned.latest_version(spark, warehouse_root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {warehouse_root}")
    return spark.read.parquet(f"{warehouse_root}/{name}/version={version}")


def scan_fact(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """All rows and columns of the published fact table."""
    return published_table(spark, warehouse_root, "fact_orders")


def warehouse_inventory(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Load audit of the latest published version: ``table_name, version, row_count, committed_at``.

    Row counts are counted by Spark from the published files (a count needs no
    column data, only the Parquet row-group sizes), and ``committed_at`` is the
    time written in the version's commit record, so an audit shows both what a
    reader sees now and when it became visible.
    """
    version = versioned.latest_version(spark, warehouse_root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {warehouse_root}")
    commit_row = (spark.read.parquet(f"{warehouse_root}/_commits/version={version}")
                  .select(F.lit(version).cast("bigint").alias("version"),
                          F.timestamp_millis("committed_at_ms").alias("committed_at")))
    counts = (published_row_counts(spark, warehouse_root)
              .withColumn("version", F.lit(version).cast("bigint")))
    return (counts.join(commit_row, "version")
                  .select("table_name", "version", "row_count", "committed_at"))


def published_row_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """``table_name, row_count`` of the published star, counted by Spark."""
    parts = [published_table(spark, warehouse_root, name)
             .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_table(df: DataFrame, root: str, note: str = "") -> DataFrame:
    """Write ``df`` as a new committed version at ``root`` and return it read back."""
    version = versioned.replace_table(df, root, note)
    return versioned.read_version(df.sparkSession, root, version)


_VALID = ("CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
          "THEN try_strptime(order_date, '%m/%d/%Y')::DATE END")

BUILD_STAR_SCHEMA_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM order_lines
),
lines AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND {_VALID} IS NOT NULL
      AND coalesce(length(order_id) <= 50, true) AND coalesce(length(customer_id) <= 50, true)
      AND coalesce(length(product_id) <= 50, true)
)
SELECT 'fact_orders' AS table_name, count(*)::BIGINT AS row_count FROM lines
UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id)::BIGINT FROM lines
UNION ALL SELECT 'dim_products', count(DISTINCT product_id)::BIGINT FROM lines
UNION ALL SELECT 'dim_locations', count(*)::BIGINT
          FROM (SELECT DISTINCT country, city, state, region, postal_code FROM lines) d"""
