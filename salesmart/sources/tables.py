"""Declared schemas and readers for the warehouse's input tables.

Every reader binds a fixed schema instead of inferring one, so ids and postal
codes stay text and money stays decimal, whatever the file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DecimalType(18, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("profit", T.DecimalType(18, 4)),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CUSTOMER_UPDATES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

PRODUCT_LISTINGS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

POSTAL_AREAS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "product_listings": PRODUCT_LISTINGS_SCHEMA,
    "postal_areas": POSTAL_AREAS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def read_customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_updates")


def read_product_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_listings")


def read_postal_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postal_areas")
