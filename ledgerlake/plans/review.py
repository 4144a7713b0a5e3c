"""Worklists for the people who keep the exports in order.

They name what the warehouse build passes over in silence: orders sent again
with another status, buyers who match no customer by spelling alone, and source
values that stop the build or are lost in cleaning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DOTTED_SHAPE, SLASHED_SHAPE, parse_order_date, parse_registration_date
from ..functions.numbers import (
    LARGEST_PRICE, coerce_quantity, is_integer, is_number, lenient_amount, money_sum, repair_float_id, strict_long, to_double,
)
from ..functions.text import blank_to_null, is_blank, swap_name_tokens, trim_text
from ..session import checkpointed
from ..sources.raw import FILE_POSITION, SOURCE_FILE
from .silver import drop_blank_keys, resolved_orders

#: File positions that are compared row by row in one group.
STRETCH = 1_000_000


def late_status_changes(raw_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Order numbers whose status changed from one sending to the next, with the revenue booked on them.

    (order_ref, kept_status, last_status, sendings, changes, revenue).  Each
    number's rows are compared within stretches of the file first and then
    stretch by stretch, so a number sent very often is not one task's work.
    """
    sent = drop_blank_keys(raw_orders, "order_ref").select(
        "order_ref",
        blank_to_null(F.lower("status")).alias("status"),
        SOURCE_FILE,
        F.floor(F.col(FILE_POSITION) / STRETCH).alias("stretch"),
        FILE_POSITION,
    )
    stretch = ["order_ref", SOURCE_FILE, "stretch"]
    rows = Window.partitionBy(*stretch).orderBy(FILE_POSITION)
    differs = (F.row_number().over(rows) > 1) & ~F.col("status").eqNullSafe(F.lag("status").over(rows))
    stretches = sent.withColumn("differs", differs).groupBy(*stretch).agg(
        F.min_by("status", FILE_POSITION).alias("first"),
        F.max_by("status", FILE_POSITION).alias("last"),
        F.count("*").alias("sendings"),
        F.count_if("differs").alias("changes"),
    )
    order = Window.partitionBy("order_ref").orderBy(SOURCE_FILE, "stretch")
    between = (F.row_number().over(order) > 1) & ~F.col("first").eqNullSafe(F.lag("last").over(order))
    place = F.struct(SOURCE_FILE, "stretch")
    changed = (
        stretches.withColumn("between", between.cast("int"))
        .groupBy("order_ref")
        .agg(
            F.min_by("first", place).alias("kept_status"),
            F.max_by("last", place).alias("last_status"),
            F.sum("sendings").alias("sendings"),
            F.sum(F.col("changes") + F.col("between")).alias("changes"),
        )
        .where("changes > 0")
        .withColumn("order_id", strict_long("order_ref", "order_ref"))
    )
    booked = fact.groupBy("order_id").agg(to_double(money_sum("revenue")).alias("revenue"))
    return changed.join(booked, "order_id", "left").select(
        "order_ref", "kept_status", "last_status", "sendings", "changes", "revenue"
    )


def _name_words(name: str) -> Column:
    """The words of a name in one fixed order and case; NULL if it has none."""
    words = F.filter(F.split(F.lower(name), " "), lambda word: word != "")
    return F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))


def unresolved_buyer_candidates(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For each order without a customer, the customers whose name holds the same words.

    (order_ref, raw_name, customer_id, candidates): one row per candidate, or one
    with a NULL ``customer_id`` and 0 candidates.  Order, case and spacing of the
    words don't matter.
    """
    unresolved = resolved_orders(raw_orders, customers).where("customer_id is null").select("order_ref", "raw_name")
    named = customers.select(_name_words("name").alias("words"), "customer_id").where("words is not null").distinct()
    counted = named.join(named.groupBy("words").agg(F.count("*").alias("candidates")), "words")
    # Stored, so that the join reads a plain shuffle on both sides and can split a frequent name.
    return (
        unresolved.withColumn("words", _name_words("raw_name"))
        .join(checkpointed(counted), "words", "left")
        .select("order_ref", "raw_name", "customer_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
    )


def _key_effect(column: str) -> Column:
    return F.when(~is_blank(column) & ~is_integer(column), "fails")


def _amount_effect(column: str) -> Column:
    unread = ~is_blank(column) & lenient_amount(column, strict=False).isNull()
    return F.when(unread, F.when(is_number(column), "fails").otherwise("null"))


def _date_effect(column: str, parsed: Column, day_first: Column) -> Column:
    return F.when(~is_blank(column) & parsed.isNull(), F.when(day_first, "fails").otherwise("null"))


def _value_effects() -> dict[str, dict[str, Column]]:
    """Per table and column: what cleaning makes of a text, NULL where it can use it."""
    registered, ordered = F.col("registration_date"), F.col("order_date")
    dotted = registered.like(DOTTED_SHAPE) | registered.like(DOTTED_SHAPE + " ")
    quantity = F.when(~is_number("qty"), "default").when(coerce_quantity("qty", strict=False).isNull(), "fails")
    return {
        "customers": {
            "customer_ref": _key_effect("customer_ref"),
            "registration_date": _date_effect("registration_date", parse_registration_date(registered, strict=False), dotted),
        },
        "stores": {"store_ref": _key_effect("store_ref")},
        "products": {"product_ref": _key_effect("product_ref"), "cost": _amount_effect("cost")},
        "orders": {
            "order_ref": _key_effect("order_ref"),
            "store_ref": F.when(~is_blank("store_ref") & repair_float_id("store_ref").isNull(), "null"),
            "order_date": _date_effect("order_date", parse_order_date(ordered, strict=False), ordered.like(SLASHED_SHAPE)),
        },
        "order_items": {
            "item_ref": _key_effect("item_ref"),
            # A line may lack its order's number, but blank text is no number.
            "order_ref": F.when(F.col("order_ref").isNotNull() & ~is_integer("order_ref"), "fails"),
            "qty": F.when(~is_blank("qty"), quantity),
            "price": F.when(F.abs(lenient_amount("price", strict=False)) >= LARGEST_PRICE, "fails").otherwise(_amount_effect("price")),
        },
    }


def _unmatched(raw: DataFrame, table: str, column: str, spellings: list[Column], known: DataFrame) -> DataFrame:
    """Texts none of whose ``spellings`` is in ``known`` (one column, ``known``)."""
    texts = raw.where(~is_blank(column)).groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("rows"))
    for spelling in spellings:
        texts = texts.withColumn("spelling", spelling).join(known, F.col("spelling") == F.col("known"), "left_anti")
    return texts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", F.lit("null").alias("effect"), "rows")


def source_value_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Source texts that would stop the build or be lost in cleaning, with the rows that hold them.

    (table_name, column_name, raw_value, effect, rows); ``effect`` is ``fails``,
    ``null`` or ``default``.  Nothing that it reports stops the check itself.
    """
    parts = []
    for table, effects in _value_effects().items():
        values = [
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"), effect.alias("effect"))
            for column, effect in effects.items()
        ]
        found = raw[table].select(F.inline(F.array(*values))).where("effect is not null")
        counted = found.groupBy("column_name", "raw_value", "effect").agg(F.count("*").alias("rows"))
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "raw_value", "effect", "rows"))
    names = drop_blank_keys(raw["customers"], "customer_ref").select(trim_text("full_name").alias("known")).distinct()
    titles = drop_blank_keys(raw["products"], "product_ref").select(trim_text("title").alias("known")).distinct()
    buyer = [swap_name_tokens("raw_value"), trim_text("raw_value")]
    parts.append(_unmatched(raw["orders"], "orders", "customer_name", buyer, names))
    parts.append(_unmatched(raw["order_items"], "order_items", "product", [trim_text("raw_value")], titles))
    return reduce(DataFrame.unionByName, parts)
