"""Customers who share all their sales, so that these are handled once for all of them.

Orders name their buyer, and every customer of that name gets the order.  So the sales
of customers with the same name are the same, and the fact holds each line once per
namesake: it grows with the customers twice, by their orders and by their namesakes.
Figures per customer come from sales that name one customer of each group instead, and
go to the others of the group last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import swap_name_tokens, trim_text
from ..operators.lookup import lookup_key
from .silver import ORDER_COLUMNS, first_orders, typed_orders

#: In orders and sales that name one customer of each group: for how many rows a row stands.
COPIES = "copies"


def copies_sum() -> Column:
    """The number of rows for which rows with ``copies`` stand."""
    return F.coalesce(F.sum(COPIES), F.lit(0)).cast("long")


def buyer_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, buyer_id, members): the group of each named customer, known by its smallest number.

    Customers are in one group if their rows hold the same names equally often.  A number
    with three or more rows and differing names stays by itself, as its lowest and
    highest name don't tell all of them.
    """
    names = customers.where("customer_id is not null and name is not null").groupBy("customer_id").agg(
        F.count("*").alias("rows"), F.min("name").alias("first_name"), F.max("name").alias("last_name")
    )
    alone = (F.col("rows") > 2) & (F.col("first_name") != F.col("last_name"))
    names = names.withColumn("alone", F.when(alone, F.col("customer_id")).otherwise(0))
    alike = ["rows", "first_name", "last_name", "alone"]
    groups = names.groupBy(*alike).agg(F.min("customer_id").alias("buyer_id"), F.count("*").alias("members"))
    return names.join(groups, alike).select("customer_id", "buyer_id", "members")


def buyer_orders(raw: DataFrame, customers: DataFrame, groups: DataFrame, *further: str) -> DataFrame:
    """The silver orders, with one customer of each group instead of all of them, and ``copies``.

    If both spellings of a name match, an order has one row per pair of matches.  The
    group's customer keeps the rows that it has in pairs with all customers.
    ``further`` names raw columns to keep.
    """
    chosen = groups.where("customer_id = buyer_id").select("customer_id", "members")
    named = customers.where("name is not null").select("customer_id", "name").join(chosen, "customer_id")
    named = named.select("name", "customer_id", F.struct("customer_id", "members").alias("buyer"))
    swapped = lookup_key(first_orders(raw), swap_name_tokens("customer_name"), named, "name", "buyer", "_swapped")
    both = lookup_key(swapped, trim_text("customer_name"), named, "name", "buyer", "_written")
    pairs = F.when(F.col("_swapped").isNotNull(), F.col("_written.members"))
    buyer = F.coalesce("_swapped", "_written")
    resolved = both.withColumn("customer_id", buyer["customer_id"]).withColumn(COPIES, F.coalesce(buyer["members"], F.lit(1).cast("long"))).withColumn(
        "_pair", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce(pairs, F.lit(1).cast("long"))))
    )
    return typed_orders(resolved, F.col(COPIES), *map(F.col, further))
