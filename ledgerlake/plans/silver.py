"""Silver layer: typed, cleaned, key-resolved tables from the bronze exports.

Every job drops rows whose key is NULL, empty or only spaces, and casts keys
strictly: a key that is not a whole number fails the run rather than
vanishing.  Orders and order lines are deduplicated on their raw key text
(first in file order wins, so '7' and '07' are different keys that both map
to 7).  Customers and products are *not* deduplicated, so a name or title
held by several rows multiplies the orders or lines that resolve to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_order_date, parse_registration_date
from ..functions.numbers import coerce_quantity, lenient_amount, repair_float_id, strict_long
from ..functions.text import blank_to_null, fill_blank, fold_case, is_blank, swap_name_tokens, trim_text
from ..operators.dedupe import keep_first
from ..operators.lookup import lookup_first_match, lookup_key
from ..sources.raw import FILE_POSITION, SOURCE_FILE

CUSTOMER_COLUMNS = ("customer_id", "name", "city", "registration_date", "type")
STORE_COLUMNS = ("store_id", "title", "city", "region")
PRODUCT_COLUMNS = ("product_id", "title", "category", "cost")
ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "status")
ORDER_ITEM_COLUMNS = ("item_id", "order_id", "product_id", "quantity", "price")


def drop_blank_keys(raw: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL, empty or only spaces."""
    return raw.where(~is_blank(key))


def silver_customers(raw: DataFrame) -> DataFrame:
    """Typed customers: one row per raw row with a key, not deduplicated."""
    return drop_blank_keys(raw, "customer_ref").select(
        strict_long("customer_ref", "customer_ref").alias("customer_id"),
        trim_text("full_name").alias("name"),
        fill_blank("city").alias("city"),
        parse_registration_date("registration_date").alias("registration_date"),
        fill_blank("customer_type").alias("type"),
    )


def silver_stores(raw: DataFrame) -> DataFrame:
    """Typed stores with a default region; identical rows merged into one."""
    return (
        drop_blank_keys(raw, "store_ref")
        .select(
            strict_long("store_ref", "store_ref").alias("store_id"),
            fold_case("title").alias("title"),
            trim_text("city").alias("city"),
            fill_blank("region").alias("region"),
        )
        .distinct()
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Typed products: trimmed title, lower-case category, lenient cost."""
    return drop_blank_keys(raw, "product_ref").select(
        strict_long("product_ref", "product_ref").alias("product_id"),
        trim_text("title").alias("title"),
        fold_case("category").alias("category"),
        lenient_amount("cost").alias("cost"),
    )


def first_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows with a key, first per raw order_ref text in file order."""
    return keep_first(drop_blank_keys(raw, "order_ref"), "order_ref")


def first_order_items(raw: DataFrame) -> DataFrame:
    """Raw order-line rows with a key, first per raw item_ref text in file order."""
    return keep_first(drop_blank_keys(raw, "item_ref"), "item_ref")


def typed_orders(resolved: DataFrame, *further: Column) -> DataFrame:
    """The silver order columns, and ``further`` ones, of raw order rows with a ``customer_id``."""
    return resolved.select(
        strict_long("order_ref", "order_ref").alias("order_id"),
        F.col("customer_id"),
        repair_float_id("store_ref").alias("store_id"),
        parse_order_date("order_date").alias("order_date"),
        blank_to_null(F.lower(F.col("status"))).alias("status"),
        *further,
    )


def resolved_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver order columns plus ``raw_name``, ``matched_by``, raw ``order_ref`` and file order.

    The buyer is looked up first by the surname-first spelling swapped round,
    then by the name as written (both exact and case-sensitive); the swapped
    match wins.  Every pairing of the two lookups' matches is its own row.
    """
    kept = first_orders(raw)
    resolved = lookup_first_match(
        kept,
        [("swapped", swap_name_tokens("customer_name")), ("as_written", trim_text("customer_name"))],
        customers,
        "name",
        "customer_id",
        "customer_id",
        matched_by="matched_by",
    )
    return typed_orders(
        resolved,
        F.col("customer_name").alias("raw_name"),
        F.col("matched_by"),
        F.col("order_ref"),
        F.col(SOURCE_FILE),
        F.col(FILE_POSITION),
    )


def silver_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed, deduplicated orders with the buyer resolved to a customer id."""
    return resolved_orders(raw, customers).select(*ORDER_COLUMNS)


def resolved_order_items(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order-line columns plus ``raw_product``, raw ``item_ref`` and file order.

    The product is looked up by exact title; a title held by k products gives
    k rows, no match gives one row with a NULL product id.
    """
    kept = first_order_items(raw)
    resolved = lookup_key(kept, trim_text("product"), products, "title", "product_id", "product_id")
    return resolved.select(
        strict_long("item_ref", "item_ref").alias("item_id"),
        strict_long("order_ref", "order_ref").alias("order_id"),
        F.col("product_id"),
        coerce_quantity("qty").alias("quantity"),
        lenient_amount("price").alias("price"),
        F.col("product").alias("raw_product"),
        F.col("item_ref"),
        F.col(SOURCE_FILE),
        F.col(FILE_POSITION),
    )


def silver_order_items(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Typed, deduplicated order lines with the product resolved by title."""
    return resolved_order_items(raw, products).select(*ORDER_ITEM_COLUMNS)
