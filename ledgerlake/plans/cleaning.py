"""Per-row views of each cleaning rule, for inspecting what the build does.

Each function shows one rule applied to every raw row (blank keys and
repeats included) next to the raw text and the row's file position, so the
effect of a rule can be checked without running the whole build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_order_date, parse_registration_date
from ..functions.numbers import coerce_quantity, lenient_amount, line_revenue_amount, repair_float_id
from ..functions.text import blank_to_null, status_label, swap_name_tokens
from ..sources.raw import FILE_POSITION
from .silver import resolved_order_items, resolved_orders


def _pos() -> F.Column:
    return F.col(FILE_POSITION).cast("long").alias("file_position")


def order_dates(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(_pos(), F.col("order_date").alias("raw_date"), parse_order_date("order_date").alias("order_date"))


def registration_dates(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        _pos(),
        F.col("registration_date").alias("raw_date"),
        parse_registration_date("registration_date").alias("registration_date"),
    )


def swapped_names(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(
        _pos(), F.col("customer_name").alias("raw_name"), swap_name_tokens("customer_name").alias("swapped_name")
    )


def store_refs(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(_pos(), F.col("store_ref").alias("raw_store"), repair_float_id("store_ref").alias("store_id"))


def line_quantities(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(_pos(), F.col("qty").alias("raw_qty"), coerce_quantity("qty").alias("quantity"))


def line_revenues(raw_items: DataFrame) -> DataFrame:
    typed = raw_items.select(_pos(), coerce_quantity("qty").alias("quantity"), lenient_amount("price").alias("price"))
    return typed.select("file_position", "quantity", "price", line_revenue_amount("quantity", "price").alias("revenue"))


def status_labels(raw_orders: DataFrame) -> DataFrame:
    """Each distinct raw status spelling (NULL included), its status, label and rows."""
    per = raw_orders.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    status = blank_to_null(F.lower(F.col("raw_status")))
    return per.select("raw_status", status.alias("status"), status_label(status).alias("label"), "rows")


def order_customer_matches(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per silver order row: the raw buyer name, resolved id and which spelling matched."""
    return resolved_orders(raw_orders, customers).select("order_id", "raw_name", "customer_id", "matched_by")


def line_product_matches(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per silver line row: the raw product text and the resolved product id."""
    return resolved_order_items(raw_items, products).select("item_id", "raw_product", "product_id")
