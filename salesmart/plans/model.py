"""The sales model: current order lines and the dimensions derived from them.

``current_lines`` is the input of every report.  A row_id can be delivered more
than once; its latest delivery (greatest ``loaded_at``) is the line's current
state, and a line counts only if that state carries a valid order date.

All derivations here are one shuffle each and keep whole tables: nothing is
collected, capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, parse_mdy, year_key
from salesmart.functions.reference_sql import with_lines


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep, per ``key``, one row with the greatest ``version_col``.

    Rows equal in key and version are copies, so the pick among them is free.
    ``row_number() == 1`` lets Spark add a partial group limit before the
    shuffle, so repeated deliveries are cut down map-side.  Keys are near
    unique line ids, so the shuffle on them is balanced.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter(F.col("_pick") == 1)
              .drop("_pick"))


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """The latest delivery of each row_id, with ``order_dt`` parsed (NULL when invalid)."""
    return latest_per_key(raw, "row_id", "loaded_at").withColumn("order_dt", parse_mdy("order_date"))


def current_lines(raw: DataFrame) -> DataFrame:
    """Current order lines: latest delivery per row_id, kept when its order date is valid.

    Adds ``order_dt`` (date), ``order_year`` (bigint) and ``order_month`` ('YYYY-MM').
    The validity filter runs after the latest delivery is chosen: a later,
    broken restatement removes the line rather than reviving an older one.
    """
    return (latest_deliveries(raw)
            .filter(F.col("order_dt").isNotNull())
            .withColumn("order_year", year_key("order_dt"))
            .withColumn("order_month", month_key("order_dt")))


def product_attributes(lines: DataFrame) -> DataFrame:
    """Product dimension: per non-null product_id, each attribute's greatest non-null value.

    Attributes are chosen separately (binary string order), so one row may mix
    values from different lines; this resolves products whose lines disagree.
    """
    return (lines.filter(F.col("product_id").isNotNull())
                 .groupBy("product_id")
                 .agg(F.max("product_name").alias("product_name"),
                      F.max("category").alias("category"),
                      F.max("sub_category").alias("sub_category")))


def customer_attributes(lines: DataFrame) -> DataFrame:
    """Customer dimension: per non-null customer_id, greatest non-null name and segment."""
    return (lines.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.max("customer_name").alias("customer_name"),
                      F.max("segment").alias("segment")))


#: Columns of a line that its product's and its customer's dimension row settle.
PRODUCT_ATTRIBUTES, CUSTOMER_ATTRIBUTES = ("product_name", "category", "sub_category"), ("customer_name", "segment")


def with_dimension_values(lines: DataFrame, *attributes: str) -> DataFrame:
    """``lines`` with the named attributes as their dimensions have them, instead of as typed on each line.

    Lines without the id have NULL there.  The dimensions have one row per id, so adaptive execution
    broadcasts them while they are small and splits the partition of a hot id when they are not.
    """
    for key, dimension, own in (("product_id", product_attributes, PRODUCT_ATTRIBUTES),
                                ("customer_id", customer_attributes, CUSTOMER_ATTRIBUTES)):
        wanted = [name for name in own if name in attributes]
        if wanted:
            lines = lines.drop(*wanted).join(dimension(lines).select(key, *wanted), key, "left")
    return lines


def location_rows(lines: DataFrame) -> DataFrame:
    """Distinct delivery addresses; NULL is a value and strings compare exactly."""
    return lines.select("country", "city", "state", "region", "postal_code").distinct()


def fact_rows(lines: DataFrame, *extra: str) -> DataFrame:
    """Fact projection of current lines: dates parsed, measures, keys and ``extra`` columns copied."""
    return lines.select(
        "row_id", "order_id", F.col("order_dt").alias("order_date"),
        parse_mdy("ship_date").alias("ship_date"), "ship_mode", "customer_id",
        "product_id", "sales", "quantity", "discount", "profit", "region", "loaded_at", *extra)


def backfill_region(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill a fact table's ``region`` from the current lines, matched by row_id.

    For fact rows that were stored without the line's region.  A fact row
    whose row_id has no current line keeps a NULL region, and fact rows are
    never dropped or repeated, since ``lines`` has one row per row_id.  An
    existing ``region`` column is replaced.  ``fact_rows`` already carries the
    region, so the warehouse build does not need this step.
    """
    regions = lines.select("row_id", F.col("region").alias("_line_region"))
    base = fact.drop("region") if "region" in fact.columns else fact
    return base.join(regions, "row_id", "left").withColumnRenamed("_line_region", "region")


def repaired_regions(lines: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """``lines`` with their ``region`` filled in where it can be, and ``region_source``.

    A line keeps its own region (source ``line``).  Without one it takes that of
    its postal code (source ``postal_area``), if the reference files the code under
    one region only; otherwise both columns are NULL.
    """
    areas = (postal_areas.filter(F.col("postal_code").isNotNull()).groupBy("postal_code")
             .agg(F.min("region").alias("area_region"), F.max("region").alias("last"))
             .filter(F.col("area_region") == F.col("last")).drop("last"))
    source = (F.when(F.col("region").isNotNull(), F.lit("line"))
              .when(F.col("area_region").isNotNull(), F.lit("postal_area")))
    return (lines.join(areas, "postal_code", "left").withColumn("region_source", source)
            .withColumn("region", F.coalesce("region", "area_region")).drop("area_region"))


def _settled(lines: DataFrame, by: str, missing: str) -> DataFrame:
    """Values of ``by`` whose lines carry exactly one different ``missing`` id, for lines that lack theirs."""
    wanted = lines.filter(F.col(missing).isNull() & F.col(by).isNotNull()).select(by).distinct()
    return (lines.filter(F.col(missing).isNotNull()).join(wanted, by, "left_semi").groupBy(by)
            .agg(F.min(missing).alias(f"_{missing}"), F.max(missing).alias("_last"))
            .filter(F.col(f"_{missing}") == F.col("_last")).drop("_last"))


def repaired_ids(lines: DataFrame) -> DataFrame:
    """``lines`` with missing customer and product ids filled in from lines that settle them, and where each id is from.

    A customer is settled by the other lines of the order (``customer_source`` is ``order``), a product by lines with
    the same product name (``product_source`` is ``name``), if these name exactly one id.  Only ids as delivered count.
    A line's own id never changes (source ``line``); an id that stays missing has no source.
    """
    for missing, by, source, name in (("customer_id", "order_id", "customer_source", "order"),
                                      ("product_id", "product_name", "product_source", "name")):
        found = F.when(F.col(missing).isNull(), F.col(f"_{missing}"))
        lines = (lines.join(_settled(lines, by, missing), by, "left")
                 .withColumn(source, F.when(F.col(missing).isNotNull(), F.lit("line")).when(found.isNotNull(), F.lit(name)))
                 .withColumn(missing, F.coalesce(missing, found)).drop(f"_{missing}"))
    return lines


DIM_CUSTOMERS_SQL = with_lines("""
SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id""")

DIM_PRODUCTS_SQL = with_lines("SELECT * FROM products")

DIM_LOCATIONS_SQL = with_lines("SELECT DISTINCT country, city, state, region, postal_code FROM lines")

BACKFILL_REGION_SQL = with_lines("""
WITH areas AS (SELECT postal_code, min(region) AS region FROM postal_areas GROUP BY postal_code HAVING count(DISTINCT region) = 1)
SELECT row_id, coalesce(l.region, a.region) AS region,
       CASE WHEN l.region IS NOT NULL THEN 'line' WHEN a.region IS NOT NULL THEN 'postal_area' END AS region_source
FROM lines l LEFT JOIN areas a ON a.postal_code = l.postal_code""")

REPAIR_MISSING_IDS_SQL = with_lines("""
WITH orders AS (SELECT order_id, min(customer_id) AS id FROM lines GROUP BY order_id HAVING count(DISTINCT customer_id) = 1),
names AS (SELECT product_name, min(product_id) AS id FROM lines GROUP BY product_name HAVING count(DISTINCT product_id) = 1)
SELECT row_id, coalesce(customer_id, o.id) AS customer_id,
       CASE WHEN customer_id IS NOT NULL THEN 'line' WHEN o.id IS NOT NULL THEN 'order' END AS customer_source,
       coalesce(product_id, n.id) AS product_id,
       CASE WHEN product_id IS NOT NULL THEN 'line' WHEN n.id IS NOT NULL THEN 'name' END AS product_source, sales
FROM lines l LEFT JOIN orders o ON o.order_id = l.order_id LEFT JOIN names n ON n.product_name = l.product_name""")
