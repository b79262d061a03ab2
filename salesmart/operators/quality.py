"""Profiling and data-quality checks on raw deliveries and reference tables.

Checks report offending keys as DataFrames instead of failing on the first
one, so a data team can see every problem of a load at once.  All of them
are single aggregations (with map-side partial aggregation) over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_mdy, utc_date
from salesmart.functions.measures import pct, r2
from salesmart.functions.reference_sql import pct as pcts
from salesmart.functions.reference_sql import r2 as r2s
from salesmart.functions.reference_sql import with_lines

ID_COLUMNS = ("order_id", "customer_id", "product_id")


def column_profile(raw: DataFrame) -> DataFrame:
    """Each column's lower-case name, Spark type name as read, and non-null count."""
    fields = raw.schema.fields
    counts = raw.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    pairs = []
    for i, f in enumerate(fields):
        pairs += [F.lit(f.name.lower()), F.lit(f.dataType.simpleString()), F.col(f"c{i}")]
    return counts.select(F.stack(F.lit(len(fields)), *pairs).alias("column_name", "data_type", "non_null_count")) \
                 .withColumn("non_null_count", F.col("non_null_count").cast("bigint"))


def preview_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any n raw rows, unchanged."""
    return raw.limit(n)


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing order, customer and product ids and missing sales; empty text is not missing."""
    def nulls(c):
        return F.count_if(F.col(c).isNull()).cast("bigint")
    return raw.agg(nulls("order_id").alias("null_order_id"), nulls("customer_id").alias("null_customer_id"),
                   nulls("product_id").alias("null_product_id"), nulls("sales").alias("null_sales"))


def check_max_length(raw: DataFrame, limit: int = 50, columns=ID_COLUMNS) -> DataFrame:
    """Rows per id column longer than ``limit`` code points (NULL is not a violation)."""
    counts = raw.agg(*[F.count_if(F.length(c) > limit).cast("bigint").alias(c) for c in columns])
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c)]
    return counts.select(F.stack(F.lit(len(columns)), *pairs).alias("column_name", "violations"))


def check_primary_key(raw: DataFrame) -> DataFrame:
    """Keys breaking uniqueness: repeated raw row ids, and customer ids with several (name, segment) versions.

    The NULL customer id is always reported when present (a key may not be NULL).
    """
    dup_rows = (raw.groupBy("row_id").agg(F.count(F.lit(1)).alias("row_count"))
                   .filter(F.col("row_count") > 1)
                   .select(F.lit("order_lines").alias("table_name"),
                           F.col("row_id").cast("string").alias("key_value"),
                           F.col("row_count").cast("bigint").alias("row_count")))
    triples = raw.select("customer_id", "customer_name", "segment").distinct()
    bad_customers = (triples.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
                            .filter((F.col("row_count") > 1) | F.col("customer_id").isNull())
                            .select(F.lit("dim_customers").alias("table_name"),
                                    F.col("customer_id").alias("key_value"),
                                    F.col("row_count").cast("bigint").alias("row_count")))
    return dup_rows.unionByName(bad_customers)


def check_foreign_key(lines: DataFrame, customer_updates: DataFrame, product_listings: DataFrame) -> DataFrame:
    """Line customer and product ids unknown to the customer feed or the product catalog.

    Both ids of a line are stacked, so the lines are read once.  They are
    reduced to one count per id before the anti-join, so only distinct keys
    take part in it.
    """
    def keys(table: DataFrame, *columns: str) -> DataFrame:
        pairs = [value for column in columns for value in (F.lit(column), F.col(column))]
        return (table.select(F.stack(F.lit(len(columns)), *pairs).alias("key_column", "key_value"))
                     .filter(F.col("key_value").isNotNull()))

    used = keys(lines, "customer_id", "product_id").groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    known = keys(customer_updates, "customer_id").unionByName(keys(product_listings, "product_id")).distinct()
    return used.join(known, ["key_column", "key_value"], "left_anti")


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Products whose lines show more than one distinct name or sub-category."""
    g = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.countDistinct("product_name").alias("name_count"),
                   F.countDistinct("sub_category").alias("sub_category_count")))
    return (g.filter((F.col("name_count") > 1) | (F.col("sub_category_count") > 1))
             .select("product_id", F.col("name_count").cast("bigint"), F.col("sub_category_count").cast("bigint")))


def postal_region_conflicts(postal_areas: DataFrame) -> DataFrame:
    """Postal codes filed under more than one sales region."""
    g = (postal_areas.filter(F.col("postal_code").isNotNull()).groupBy("postal_code")
                     .agg(F.countDistinct("region").alias("region_count")))
    return g.filter(F.col("region_count") > 1).select("postal_code", F.col("region_count").cast("bigint"))


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """Row ids delivered more than once, with deliveries, versions, load span and whether values changed.

    A measure changed when its rows disagree, NULL counting as a value:
    min differs from max, or some rows are NULL and some are not.
    """
    measures = ("quantity", "sales", "discount", "profit")
    aggs = [F.count(F.lit(1)).alias("deliveries"), F.size(F.collect_set("loaded_at")).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")]
    for m in measures:
        aggs += [F.min(m).alias(f"mn_{m}"), F.max(m).alias(f"mx_{m}"), F.count(m).alias(f"n_{m}")]
    g = raw.groupBy("row_id").agg(*aggs).filter(F.col("deliveries") > 1)
    changed = F.lit(False)
    for m in measures:
        differs = (F.col(f"mn_{m}") != F.col(f"mx_{m}")) | \
                  ((F.col(f"n_{m}") > 0) & (F.col(f"n_{m}") < F.col("deliveries")))
        changed = changed | F.coalesce(differs, F.lit(False))
    return g.select("row_id", F.col("deliveries").cast("bigint"), F.col("versions").cast("bigint"),
                    "first_loaded_at", "last_loaded_at", changed.alias("changed"))


def late_arrivals(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per order month: lines, lines loaded more than ``days`` after their order date, share and sales."""
    late = F.datediff(utc_date("loaded_at"), F.col("order_dt")) > days
    g = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"),
        F.sum(F.when(late, F.col("sales"))).alias("s_late"))
    return (g.select("order_month", F.col("n").cast("bigint").alias("line_count"),
                     F.col("n_late").cast("bigint").alias("late_line_count"),
                     pct("n_late", "n").alias("late_pct"),
                     F.coalesce(r2("s_late"), F.lit(0).cast("decimal(38,2)")).alias("late_sales"))
             .orderBy("order_month"))


def invalid_line_reasons(raw: DataFrame, limit: int = 50) -> DataFrame:
    """Every raw row's validation failures: one row per distinct (row_id, loaded_at, reason).

    Reasons: ``bad_order_date`` (missing or not a M/D/YYYY calendar date),
    ``bad_ship_date`` (present but not such a date), ``long_id`` (an order,
    customer or product id longer than ``limit`` code points).
    """
    too_long = F.lit(False)
    for c in ID_COLUMNS:
        too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
    reasons = F.filter(F.array(
        F.when(parse_mdy("order_date").isNull(), F.lit("bad_order_date")),
        F.when(F.col("ship_date").isNotNull() & parse_mdy("ship_date").isNull(), F.lit("bad_ship_date")),
        F.when(too_long, F.lit("long_id"))), lambda r: r.isNotNull())
    return (raw.select("row_id", "loaded_at", "source_file", F.explode(reasons).alias("reason"))
               .select("row_id", "loaded_at", "reason", "source_file")
               .dropDuplicates(["row_id", "loaded_at", "reason"]))



_VALID_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                   "THEN try_strptime({c}, '%m/%d/%Y')::DATE END")

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM order_lines"

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_id,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id,
       count(*) FILTER (WHERE sales IS NULL)::BIGINT AS null_sales
FROM order_lines"""

CHECK_MAX_LENGTH_SQL = """
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE length(order_id) > 50)::BIGINT AS violations FROM order_lines
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50)::BIGINT FROM order_lines
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE length(product_id) > 50)::BIGINT FROM order_lines"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'order_lines' AS table_name, row_id::VARCHAR AS key_value, count(*)::BIGINT AS row_count
FROM order_lines GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id, count(*)::BIGINT
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_lines) t
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL"""

CHECK_FOREIGN_KEY_SQL = with_lines("""
SELECT 'customer_id' AS key_column, customer_id AS key_value, count(*)::BIGINT AS row_count
FROM lines WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, count(*)::BIGINT
FROM lines WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_listings WHERE product_id IS NOT NULL)
GROUP BY product_id""")

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = with_lines("""
SELECT product_id, count(DISTINCT product_name)::BIGINT AS name_count,
       count(DISTINCT sub_category)::BIGINT AS sub_category_count
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT sub_category) > 1""")

POSTAL_REGION_CONFLICTS_SQL = """
SELECT postal_code, count(DISTINCT region)::BIGINT AS region_count
FROM postal_areas WHERE postal_code IS NOT NULL GROUP BY postal_code HAVING count(DISTINCT region) > 1"""

REDELIVERED_LINES_SQL = """
SELECT row_id, count(*)::BIGINT AS deliveries, count(DISTINCT loaded_at)::BIGINT AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (quantity, sales, discount, profit)) > 1 AS changed
FROM order_lines GROUP BY row_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = with_lines(f"""
WITH t AS (SELECT *, (timezone('UTC', loaded_at)::DATE - order_dt) > 30 AS late FROM lines)
SELECT order_month, count(*)::BIGINT AS line_count, count(*) FILTER (WHERE late)::BIGINT AS late_line_count,
       {pcts('count(*) FILTER (WHERE late)', 'count(*)')} AS late_pct,
       coalesce({r2s('sum(sales) FILTER (WHERE late)')}, 0)::DECIMAL(38,2) AS late_sales
FROM t GROUP BY order_month ORDER BY order_month""")

QUARANTINE_INVALID_LINES_SQL = f"""
WITH r AS (
    SELECT DISTINCT row_id, loaded_at, source_file,
           {_VALID_DATE_SQL.format(c='order_date')} IS NULL AS bad_order,
           ship_date IS NOT NULL AND {_VALID_DATE_SQL.format(c='ship_date')} IS NULL AS bad_ship,
           coalesce(length(order_id) > 50, false) OR coalesce(length(customer_id) > 50, false)
             OR coalesce(length(product_id) > 50, false) AS long_id
    FROM order_lines
)
SELECT row_id, loaded_at, 'bad_order_date' AS reason, source_file FROM r WHERE bad_order
UNION ALL SELECT row_id, loaded_at, 'bad_ship_date', source_file FROM r WHERE bad_ship
UNION ALL SELECT row_id, loaded_at, 'long_id', source_file FROM r WHERE long_id"""

INGEST_ORDER_LINES_SQL = f"""
SELECT row_id, order_id, {_VALID_DATE_SQL.format(c='order_date')} AS order_date,
       {_VALID_DATE_SQL.format(c='ship_date')} AS ship_date, ship_mode, customer_id, product_id,
       sales, quantity, discount, profit, region, loaded_at, source_file,
       {_VALID_DATE_SQL.format(c='order_date')} IS NOT NULL AS order_date_valid
FROM order_lines"""
