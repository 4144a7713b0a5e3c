"""One job per published question, each a function of (spark, source_dir).

``source_dir`` holds the five raw exports (``src_customers.parquet``, ...).
Most jobs compose the warehouse lazily from the exports and return a lazy
DataFrame; the caller decides when to collect or write it.  Jobs whose
purpose is to store tables (the layer builds and the full refresh) write to a
fresh folder below the session's shared folder (``spark.checkpoint.dir``)
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .plans import analysis, approximate, cleaning, models, quality, recommendations, reconciliation, reports, review, warehouse
from .plans.gold import Star
from .plans.warehouse import RAW_NAMES, lazy_warehouse
from .session import new_work_dir
from .sources.raw import read_source
from .sources.tables import TableStore


def _star(spark: SparkSession, source_dir: str) -> Star:
    return lazy_warehouse(spark, source_dir).star()


def _buyer_star(spark: SparkSession, source_dir: str) -> Star:
    return lazy_warehouse(spark, source_dir).buyer_star()


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, purpose))


# ---- layers -----------------------------------------------------------------


def stage_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the five exports as bronze tables; (table_name, row_count) per table."""
    wh = lazy_warehouse(spark, source_dir)
    store = _store(spark, "bronze")
    warehouse.stage_bronze(store, wh.bronze)
    rows = [(name, store.row_count("bronze", name)) for name in RAW_NAMES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _write_one(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    return _store(spark, f"{layer}-{name}").write(layer, name, df)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "silver", "customers", lazy_warehouse(spark, source_dir).silver["customers"])


def silver_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "silver", "stores", lazy_warehouse(spark, source_dir).silver["stores"])


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "silver", "products", lazy_warehouse(spark, source_dir).silver["products"])


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _write_one(spark, "silver", "orders", lazy_warehouse(spark, source_dir).silver["orders"])
    warehouse.warn_unresolved(orders.where(F.col("customer_id").isNull()).count())
    return orders


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "silver", "order_items", lazy_warehouse(spark, source_dir).silver["order_items"])


def gold_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "gold", "dim_customers", lazy_warehouse(spark, source_dir).gold["dim_customers"])


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "gold", "dim_products", lazy_warehouse(spark, source_dir).gold["dim_products"])


def gold_dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "gold", "dim_stores", lazy_warehouse(spark, source_dir).gold["dim_stores"])


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _buyer_star(spark, source_dir)
    return _write_one(spark, "gold", "fact_sales", star.for_each_customer(star.fact_sales))


def gold_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_one(spark, "gold", "dim_date", lazy_warehouse(spark, source_dir).gold["dim_date"])


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh folder; (layer, table_name, row_count) for all 15 tables."""
    return warehouse.build_warehouse(spark, source_dir, new_work_dir(spark, "warehouse"))


def warehouse_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the fifteen tables, computed lazily from the exports."""
    return warehouse.lazy_audit(spark, lazy_warehouse(spark, source_dir))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines with no silver order, written as a quarantine table."""
    wh = lazy_warehouse(spark, source_dir)
    orphans = quality.orphan_order_lines(wh.silver["order_items"], wh.silver["orders"])
    return _write_one(spark, "quarantine", "orphan_order_lines", orphans)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = lazy_warehouse(spark, source_dir)
    return quality.orders_without_lines(wh.silver["orders"], wh.silver["order_items"])


# ---- cleaning rules, row by row --------------------------------------------------


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.order_dates(read_source(spark, source_dir, "orders"))


def parse_registration_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.registration_dates(read_source(spark, source_dir, "customers"))


def swap_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.swapped_names(read_source(spark, source_dir, "orders"))


def repair_store_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.store_refs(read_source(spark, source_dir, "orders"))


def coerce_line_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.line_quantities(read_source(spark, source_dir, "order_items"))


def line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.line_revenues(read_source(spark, source_dir, "order_items"))


def status_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.status_labels(read_source(spark, source_dir, "orders"))


def resolve_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = lazy_warehouse(spark, source_dir)
    return cleaning.order_customer_matches(wh.bronze["orders"], wh.silver["customers"])


def resolve_line_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = lazy_warehouse(spark, source_dir)
    return cleaning.line_product_matches(wh.bronze["order_items"], wh.silver["products"])


# ---- audits -----------------------------------------------------------------------


def unresolved_customer_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of counts; logs a warning when orders have no resolved customer."""
    counts = warehouse.unresolved_counts(lazy_warehouse(spark, source_dir).silver["orders"])
    row = counts.first()
    warehouse.warn_unresolved(row["unresolved_orders"])
    return spark.createDataFrame([row], counts.schema)


def duplicate_order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rejects(lazy_warehouse(spark, source_dir).bronze)


def blank_key_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.blank_key_rejects(lazy_warehouse(spark, source_dir).bronze)


def product_title_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_title_collisions(lazy_warehouse(spark, source_dir).silver["products"])


def store_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.store_key_conflicts(lazy_warehouse(spark, source_dir).silver["stores"])


def customer_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_name_collisions(lazy_warehouse(spark, source_dir).silver["customers"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_identity_groups(lazy_warehouse(spark, source_dir).silver["customers"])


def late_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from .plans.silver import resolved_orders

    wh = lazy_warehouse(spark, source_dir)
    return quality.late_order_counts(resolved_orders(wh.bronze["orders"], wh.silver["customers"]))


# ---- fixed reports ----------------------------------------------------------------


def top_products_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_region(_buyer_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(_buyer_star(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_pairs(_buyer_star(spark, source_dir))


def multi_quarter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.multi_quarter_customers(_buyer_star(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(_buyer_star(spark, source_dir))


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_product(_buyer_star(spark, source_dir))


def quarterly_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_region_revenue(_buyer_star(spark, source_dir))


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_status_breakdown(_buyer_star(spark, source_dir))


def region_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_series(_buyer_star(spark, source_dir))


def sql_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The example CTE report run through the user-SQL runner over the gold views."""
    wh = lazy_warehouse(spark, source_dir)
    tables = dict(wh.gold)
    tables["orders"] = wh.silver["orders"]
    return reports.sql_report(spark, tables, reports.EXAMPLE_REPORT_SQL)


def report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse once, then run the eight fixed reports over the stored star."""
    target = new_work_dir(spark, "suite")
    warehouse.build_warehouse(spark, source_dir, target)
    return reports.report_suite_rows(warehouse.stored_warehouse(spark, target).buyer_star())


def report_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per revenue report, the line revenue it misses and that it counts more than once."""
    return reconciliation.report_revenue_reconciliation(lazy_warehouse(spark, source_dir))


# ---- further analyses -------------------------------------------------------------


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.enriched_sales(_buyer_star(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_lifetime_value(_buyer_star(spark, source_dir))


def registration_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.registration_cohort_revenue(_buyer_star(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.average_order_value_by_month(_star(spark, source_dir))


def region_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.region_status_breakdown(_star(spark, source_dir))


def cancelled_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cancelled_revenue_share(_star(spark, source_dir))


def product_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_price_drift(_star(spark, source_dir))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_order_gaps(_buyer_star(spark, source_dir))


def cross_city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cross_city_revenue(_buyer_star(spark, source_dir))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.weekday_revenue(_star(spark, source_dir))


def product_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_repeat_rate(_buyer_star(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.basket_size_distribution(_star(spark, source_dir))


def customer_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_type_revenue(_buyer_star(spark, source_dir))


def city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.city_revenue(_buyer_star(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.daily_revenue(_star(spark, source_dir))


def region_quarter_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.region_quarter_share(_star(spark, source_dir))


def new_vs_returning_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.new_vs_returning_customers_by_month(_star(spark, source_dir))


def product_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_association_rules(_star(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_rfm_scores(_buyer_star(spark, source_dir))


def latest_quarter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.latest_quarter_sales(_buyer_star(spark, source_dir))


def trailing_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.trailing_year_sales(_buyer_star(spark, source_dir))


def basket_product_id_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.basket_product_id_pairs(_star(spark, source_dir))


def latest_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.latest_sale_date(_star(spark, source_dir))


def store_revenue_rank_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.store_revenue_rank_by_region(_star(spark, source_dir))


def top_customers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.top_customers_by_store(_star(spark, source_dir))


def customer_quarter_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_quarter_activity(_buyer_star(spark, source_dir))


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.store_monthly_revenue(_star(spark, source_dir))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_revenue(_star(spark, source_dir))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_margin(_star(spark, source_dir))


# ---- approximate summaries and models ----------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(_star(spark, source_dir))


def approx_order_value_quantiles_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles_by_region(_star(spark, source_dir))


def approx_value_tier_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_value_tier_cutoffs(_buyer_star(spark, source_dir))


def approx_top_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_product_pairs(_buyer_star(spark, source_dir))


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_value_clusters(_buyer_star(spark, source_dir))


def repeat_buyer_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.repeat_buyer_propensity(_buyer_star(spark, source_dir))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(_star(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five titles per buying customer that they are likeliest to buy next and never bought."""
    return recommendations.recommend(_buyer_star(spark, source_dir))


def category_pair_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_pair_orders(_star(spark, source_dir))


# ---- worklists for the exports ------------------------------------------------------


def late_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = lazy_warehouse(spark, source_dir)
    return review.late_status_changes(wh.bronze["orders"], wh.gold["fact_sales"])


def unresolved_buyer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = lazy_warehouse(spark, source_dir)
    return review.unresolved_buyer_candidates(wh.bronze["orders"], wh.silver["customers"])


def source_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.source_value_check(lazy_warehouse(spark, source_dir).bronze)
