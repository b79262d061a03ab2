"""Runnable jobs: each reads the input tables under ``tables_dir`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per input table
(``order_lines.parquet``, ``customer_updates.parquet``, ``product_listings.parquet``,
``postal_areas.parquet``).  Reports run on the current order lines
(``salesmart.plans.model.current_lines``); profiling and checks run on the raw
deliveries.  A report with ``**filters`` takes ``years``, ``regions``,
``categories``, ``segments`` and ``customer_ids``, and covers the lines that
pass them all.  Jobs that publish tables write under ``output_dir`` when given,
otherwise under a fresh folder in the cluster's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import (approx, baskets, cube, customer360, customers, forecast, growth, loss_risk, overview,
                                 products, quality, regions, shipping)
from salesmart.plans import daily_load, dimensions, historical_star, monthly, warehouse
from salesmart.plans.fact_store import upsert_drops
from salesmart.plans.model import (current_lines, customer_attributes, fact_rows, location_rows, product_attributes,
                                  repaired_ids, repaired_regions)
from salesmart.plans.storage import new_work_dir
from salesmart.sources.tables import (read_customer_updates, read_order_lines, read_postal_areas,
                                      read_product_listings, table_path)
from salesmart.streaming import jobs as streams


def _lines(spark: SparkSession, tables_dir: str, *grouped_by: str, **filters) -> DataFrame:
    """Current lines passing the filters; ``grouped_by`` names the dimension attributes that the report groups by."""
    return overview.slice_lines(current_lines(read_order_lines(spark, tables_dir)), grouped_by=grouped_by, **filters)


# Headline figures
def kpi_summary(spark, tables_dir, **filters):
    return overview.kpi_summary(_lines(spark, tables_dir, **filters))


def loss_transactions(spark, tables_dir, **filters):
    return overview.loss_transactions(_lines(spark, tables_dir, **filters))


def executive_scorecard(spark, tables_dir, **filters):
    return overview.executive_scorecard(_lines(spark, tables_dir, **filters))


def filtered_kpi_summary(spark, tables_dir, years=None, regions=None, categories=None,
                         segments=None, customer_ids=None):
    return overview.filtered_kpi_summary(_lines(spark, tables_dir), years, regions, categories,
                                         segments, customer_ids)


def filtered_report_pack(spark, tables_dir, years=None, regions=("West",), categories=None, segments=None,
                         customer_ids=None):
    return cube.filtered_report_pack(_lines(spark, tables_dir), years=years, regions=regions, categories=categories,
                                     segments=segments, customer_ids=customer_ids)


# Time
def yearly_revenue(spark, tables_dir, **filters):
    return growth.yearly_revenue(_lines(spark, tables_dir, **filters))


def monthly_revenue(spark, tables_dir, **filters):
    return growth.monthly_revenue(_lines(spark, tables_dir, **filters))


def yearly_performance(spark, tables_dir, **filters):
    return growth.yearly_performance(_lines(spark, tables_dir, **filters))


def mom_growth(spark, tables_dir, **filters):
    return growth.mom_growth(_lines(spark, tables_dir, **filters))


def running_revenue(spark, tables_dir, **filters):
    return growth.running_revenue(_lines(spark, tables_dir, **filters))


def yoy_variance(spark, tables_dir, **filters):
    return growth.yoy_variance(_lines(spark, tables_dir, **filters))


def target_vs_actual(spark, tables_dir, growth_rate="0.10", **filters):
    return growth.target_vs_actual(_lines(spark, tables_dir, **filters), growth_rate)


def calendar_growth(spark, tables_dir, **filters):
    return growth.calendar_growth(_lines(spark, tables_dir, **filters))


def revenue_volatility(spark, tables_dir, **filters):
    return growth.revenue_volatility(_lines(spark, tables_dir, **filters))


def revenue_bridge(spark, tables_dir, **filters):
    return growth.revenue_bridge(_lines(spark, tables_dir, **filters))


def revenue_restatement(spark, tables_dir, close_days=30):
    return growth.revenue_restatement(read_order_lines(spark, tables_dir), close_days)


def revenue_forecast(spark, tables_dir, **filters):
    return forecast.revenue_forecast(_lines(spark, tables_dir, **filters))


# Regions
def region_revenue(spark, tables_dir, **filters):
    return regions.region_revenue(_lines(spark, tables_dir, **filters))


def region_contribution(spark, tables_dir, **filters):
    return regions.region_contribution(_lines(spark, tables_dir, **filters))


def region_profit_rank(spark, tables_dir, **filters):
    return regions.region_profit_rank(_lines(spark, tables_dir, **filters))


def region_scorecard(spark, tables_dir, **filters):
    return regions.region_scorecard(_lines(spark, tables_dir, **filters))


def region_subcategory_contribution(spark, tables_dir, **filters):
    return regions.region_subcategory_contribution(_lines(spark, tables_dir, "sub_category", **filters))


def region_category_contribution(spark, tables_dir, **filters):
    return regions.region_category_contribution(_lines(spark, tables_dir, "category", **filters))


def top_region(spark, tables_dir, **filters):
    return regions.top_region(_lines(spark, tables_dir, **filters))


# Products and discounts
def category_profitability(spark, tables_dir, **filters):
    return products.category_profitability(_lines(spark, tables_dir, "category", **filters))


def worst_subcategories(spark, tables_dir, n=5, **filters):
    return products.worst_subcategories(_lines(spark, tables_dir, "sub_category", **filters), n)


def category_profit_rank(spark, tables_dir, **filters):
    return products.category_profit_rank(_lines(spark, tables_dir, "category", **filters))


def category_avg_discount(spark, tables_dir, **filters):
    return products.category_avg_discount(_lines(spark, tables_dir, "category", **filters))


def discount_impact(spark, tables_dir, **filters):
    return products.discount_impact(_lines(spark, tables_dir, **filters))


def profit_by_discount_range(spark, tables_dir, edges=("0", "0.2", "0.4"), **filters):
    return products.profit_by_discount_range(_lines(spark, tables_dir, **filters), edges)


def discount_cap_simulation(spark, tables_dir, cap="0.2", **filters):
    return products.discount_cap_simulation(_lines(spark, tables_dir, "category", **filters), cap)


def discount_response(spark, tables_dir, **filters):
    return products.discount_response(_lines(spark, tables_dir, "category", **filters))


def product_affinity(spark, tables_dir, min_orders=2, **filters):
    return baskets.product_affinity(_lines(spark, tables_dir, **filters), min_orders)


# Customers
def customer_revenue_rank(spark, tables_dir, n=10, **filters):
    return customers.customer_revenue_rank(_lines(spark, tables_dir, **filters), n)


def customer_contribution(spark, tables_dir, n=5, **filters):
    return customers.customer_contribution(_lines(spark, tables_dir, **filters), n)


def top_customer_concentration(spark, tables_dir, fraction="0.2", **filters):
    return customers.top_customer_concentration(_lines(spark, tables_dir, **filters), fraction)


def customer_lifetime_revenue(spark, tables_dir, **filters):
    return customers.customer_lifetime_revenue(_lines(spark, tables_dir, **filters))


def customer_quadrants(spark, tables_dir, **filters):
    return customers.customer_quadrants(_lines(spark, tables_dir, **filters))


def customer_quadrant_counts(spark, tables_dir, **filters):
    return customers.customer_quadrant_counts(_lines(spark, tables_dir, **filters))


def segment_performance(spark, tables_dir, **filters):
    return customers.segment_performance(_lines(spark, tables_dir, "segment", **filters))


def revenue_at_risk(spark, tables_dir, margin_floor=None, **filters):
    return customers.revenue_at_risk(_lines(spark, tables_dir, **filters), margin_floor)


def pareto_curve(spark, tables_dir, cutoff="0.8", **filters):
    return customers.pareto_curve(_lines(spark, tables_dir, **filters), cutoff)


def repeat_purchase_frequency(spark, tables_dir, **filters):
    return customers.repeat_purchase_frequency(_lines(spark, tables_dir, **filters))


def lapsing_customers(spark, tables_dir, factor=3, **filters):
    return customers.lapsing_customers(_lines(spark, tables_dir, **filters), factor)


def customer_cohort_retention(spark, tables_dir, **filters):
    return customers.customer_cohort_retention(_lines(spark, tables_dir, **filters))


def revenue_concentration_index(spark, tables_dir, **filters):
    return customers.revenue_concentration_index(_lines(spark, tables_dir, **filters))


# Customer drill-through
def customer_360_kpis(spark, tables_dir, customer_id=None, **filters):
    return customer360.customer_360_kpis(_lines(spark, tables_dir, "customer_name", **filters), customer_id)


def customer_360_trend(spark, tables_dir, customer_id=None, **filters):
    return customer360.customer_360_trend(_lines(spark, tables_dir, **filters), customer_id)


def customer_360_orders(spark, tables_dir, customer_id=None, **filters):
    return customer360.customer_360_orders(_lines(spark, tables_dir, **filters), customer_id)


def customer_360_category_mix(spark, tables_dir, customer_id=None, **filters):
    return customer360.customer_360_category_mix(_lines(spark, tables_dir, "category", **filters), customer_id)


# Raw profiling and checks
def column_profile(spark, tables_dir):
    return quality.column_profile(read_order_lines(spark, tables_dir))


def preview_rows(spark, tables_dir, n=10):
    return quality.preview_rows(read_order_lines(spark, tables_dir), n)


def row_count(spark, tables_dir):
    return quality.row_count(read_order_lines(spark, tables_dir))


def null_profile(spark, tables_dir):
    return quality.null_profile(read_order_lines(spark, tables_dir))


def check_max_length(spark, tables_dir, limit=50):
    return quality.check_max_length(read_order_lines(spark, tables_dir), limit)


def check_primary_key(spark, tables_dir):
    return quality.check_primary_key(read_order_lines(spark, tables_dir))


def check_foreign_key(spark, tables_dir):
    return quality.check_foreign_key(_lines(spark, tables_dir), read_customer_updates(spark, tables_dir),
                                     read_product_listings(spark, tables_dir))


def product_attribute_conflicts(spark, tables_dir):
    return quality.product_attribute_conflicts(_lines(spark, tables_dir))


def postal_region_conflicts(spark, tables_dir):
    return quality.postal_region_conflicts(read_postal_areas(spark, tables_dir))


def redelivered_lines(spark, tables_dir):
    return quality.redelivered_lines(read_order_lines(spark, tables_dir))


def ship_lead_time(spark, tables_dir, **filters):
    return shipping.ship_lead_time(_lines(spark, tables_dir, **filters))


def late_arrivals(spark, tables_dir, days=30, **filters):
    return quality.late_arrivals(_lines(spark, tables_dir, **filters), days)


# Estimates
def approx_monthly_active_customers(spark, tables_dir, **filters):
    return approx.approx_monthly_active_customers(_lines(spark, tables_dir, **filters))


def approx_order_value_quantiles(spark, tables_dir, **filters):
    return approx.approx_order_value_quantiles(_lines(spark, tables_dir, **filters))


# Jobs that write tables.  ``output_dir`` defaults to a fresh folder under the
# cluster's shared checkpoint location.
def _out(spark, output_dir, purpose):
    return output_dir or new_work_dir(spark, purpose)


def ingest_order_lines(spark, tables_dir, output_dir=None):
    """Typed staging table of every raw delivery, written and read back."""
    staged = warehouse.staged_typed_lines(read_order_lines(spark, tables_dir))
    return warehouse.publish_table(staged, _out(spark, output_dir, "staging_order_lines"), "typed staging")


def quarantine_invalid_lines(spark, tables_dir, output_dir=None):
    """Rejects table: raw rows failing validation, with the reason."""
    rejects = quality.invalid_line_reasons(read_order_lines(spark, tables_dir))
    return warehouse.publish_table(rejects, _out(spark, output_dir, "rejects"), "rejects")


def dim_customers(spark, tables_dir, output_dir=None):
    return warehouse.publish_table(customer_attributes(_lines(spark, tables_dir)),
                                   _out(spark, output_dir, "dim_customers"), "dim_customers")


def dim_products(spark, tables_dir, output_dir=None):
    return warehouse.publish_table(product_attributes(_lines(spark, tables_dir)),
                                   _out(spark, output_dir, "dim_products"), "dim_products")


def dim_locations(spark, tables_dir, output_dir=None):
    return warehouse.publish_table(location_rows(_lines(spark, tables_dir)),
                                   _out(spark, output_dir, "dim_locations"), "dim_locations")


def build_star_schema(spark, tables_dir, output_dir=None):
    """Build and publish the star; returns the row counts of the published tables."""
    root = _out(spark, output_dir, "warehouse")
    warehouse.build_star_schema(read_order_lines(spark, tables_dir), root)
    return warehouse.published_row_counts(spark, root)


def warehouse_inventory(spark, tables_dir, output_dir=None):
    """Build the star, then audit the published version: each table's row count and the commit time."""
    root = _out(spark, output_dir, "warehouse")
    warehouse.build_star_schema(read_order_lines(spark, tables_dir), root)
    return warehouse.warehouse_inventory(spark, root)


def scan_fact(spark, tables_dir, output_dir=None):
    """Build and publish the star, then read its whole fact table back."""
    root = _out(spark, output_dir, "warehouse")
    warehouse.build_star_schema(read_order_lines(spark, tables_dir), root)
    return warehouse.scan_fact(spark, root).drop("loaded_at", "order_year")


def load_daily_drops(spark, tables_dir, output_dir=None):
    """Apply every new file drop to the warehouse; returns what each drop changed."""
    return daily_load.load_daily_drops(read_order_lines(spark, tables_dir), _out(spark, output_dir, "daily_warehouse"))


def _publish_fact(spark, lines, output_dir, purpose, *extra):
    """Store the fact table of repaired ``lines``, with the columns that tell where repairs are from; returns it."""
    fact = fact_rows(lines, *extra)
    return warehouse.publish_table(fact, _out(spark, output_dir, purpose), purpose)


def backfill_region(spark, tables_dir, output_dir=None):
    """Store the fact table with regions repaired from the postal reference; returns each line's region."""
    repaired = repaired_regions(_lines(spark, tables_dir), read_postal_areas(spark, tables_dir))
    fact = _publish_fact(spark, repaired, output_dir, "fact_regions", "region_source")
    return fact.select("row_id", "region", "region_source")


def repair_missing_ids(spark, tables_dir, output_dir=None):
    """Store the fact table with missing customer and product ids filled in; returns each line's ids."""
    fact = _publish_fact(spark, repaired_ids(_lines(spark, tables_dir)), output_dir, "fact_ids", "customer_source",
                         "product_source")
    return fact.select("row_id", "customer_id", "customer_source", "product_id", "product_source", "sales")


def loss_risk_scores(spark, tables_dir, output_dir=None):
    """Learn from earlier years which lines lose money, store the model, and score the latest year's lines."""
    lines = _lines(spark, tables_dir).filter("profit IS NOT NULL")
    latest = F.col("order_year") == lines.agg(F.max("order_year")).scalar()
    model = warehouse.publish_table(loss_risk.learn_loss_shares(lines.filter(~latest)),
                                    _out(spark, output_dir, "loss_model"), "loss shares")
    scores = loss_risk.score_loss_risk(lines.filter(latest), model).filter("loss_probability IS NOT NULL")
    return (lines.select("row_id", (F.col("profit") < 0).alias("is_loss")).join(scores, "row_id")
                 .select("row_id", "is_loss", "loss_probability"))


def withdraw_drop(spark, tables_dir, source_file=None, output_dir=None):
    """Load every drop, then take a faulty one back (by default the largest); returns what that did to each of its lines."""
    root, raw = _out(spark, output_dir, "daily_warehouse"), read_order_lines(spark, tables_dir)
    daily_load.load_daily_drops(raw, root)
    return daily_load.withdraw_drop(raw, root, source_file or daily_load.largest_drop(raw))


def build_historical_star(spark, tables_dir, output_dir=None):
    """Publish the fact table against customer and product history; returns the fact table."""
    return historical_star.build_historical_star(
        read_order_lines(spark, tables_dir), read_customer_updates(spark, tables_dir), read_product_listings(spark, tables_dir),
        _out(spark, output_dir, "historical_star"))


def dashboard_cube(spark, tables_dir, output_dir=None):
    """The headline measures of every slice, as a stored table for dashboards to look rows up in."""
    return warehouse.publish_table(cube.dashboard_cube(_lines(spark, tables_dir)),
                                   _out(spark, output_dir, "dashboard_cube"), "dashboard cube")


def upsert_fact_orders(spark, tables_dir, output_dir=None, n_batches=1):
    """Merge all pending drops into the fact table by row_id; returns the fact table.

    By default all pending drops go into one merge; ``n_batches`` splits them
    into that many consecutive merges, to bound the size of each one.
    """
    return upsert_drops(read_order_lines(spark, tables_dir), _out(spark, output_dir, "fact_orders"), n_batches)


def incremental_monthly_revenue(spark, tables_dir, output_dir=None, n_batches=1):
    """Apply pending drops to the fact table and the monthly totals; returns the monthly table."""
    return monthly.incremental_monthly_revenue(read_order_lines(spark, tables_dir),
                                               _out(spark, output_dir, "monthly_revenue"), n_batches)


def customer_history(spark, tables_dir, output_dir=None):
    return dimensions.store_customer_history(read_customer_updates(spark, tables_dir),
                                             _out(spark, output_dir, "customer_history"))


def customer_current(spark, tables_dir, output_dir=None):
    return dimensions.store_customer_current(read_customer_updates(spark, tables_dir),
                                             _out(spark, output_dir, "customer_current"))


def product_listing_current(spark, tables_dir, output_dir=None):
    return dimensions.store_product_listing_current(read_product_listings(spark, tables_dir),
                                                    _out(spark, output_dir, "product_listing_current"))


# Streams, run until every available file is processed
def _stream_paths(spark, output_dir, purpose):
    root = _out(spark, output_dir, purpose)
    return root, f"{root}/_stream_checkpoint"


def _source(tables_dir, name):
    # A glob, so that a single-file table and a folder of drop files both stream.
    return f"{table_path(tables_dir, name)}*"


def stream_fact_orders(spark, tables_dir, output_dir=None):
    root, chk = _stream_paths(spark, output_dir, "stream_fact_orders")
    return streams.stream_fact_orders(spark, _source(tables_dir, "order_lines"), f"{root}/store", chk)


def stream_monthly_revenue(spark, tables_dir, output_dir=None):
    root, chk = _stream_paths(spark, output_dir, "stream_monthly_revenue")
    return streams.stream_monthly_revenue(spark, _source(tables_dir, "order_lines"), f"{root}/store", chk)


def stream_drop_audit(spark, tables_dir, output_dir=None):
    root, chk = _stream_paths(spark, output_dir, "stream_drop_audit")
    return streams.stream_drop_audit(spark, _source(tables_dir, "order_lines"), f"{root}/audit", chk)


def stream_customer_current(spark, tables_dir, output_dir=None):
    root, chk = _stream_paths(spark, output_dir, "stream_customer_current")
    return streams.stream_customer_current(spark, _source(tables_dir, "customer_updates"), f"{root}/table", chk)
