"""Gold layer: the star schema published from silver.

``fact_sales`` is at order-line grain: every silver line paired with every
silver order of the same order id (inner join, so orphan lines and orders
without lines are absent).  Cancelled and unresolved orders stay; revenue is
quantity times price rounded to cents exactly in decimal.  The dimensions
publish the silver rows unchanged; ``dim_date`` holds the distinct sale dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_parts
from ..functions.numbers import MONEY_DECIMAL, line_revenue_amount, money_sum
from .buyers import COPIES, copies_sum
from .silver import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, STORE_COLUMNS

FACT_COLUMNS = (
    "item_id", "order_id", "customer_id", "product_id", "store_id", "date", "quantity", "price", "revenue",
)


@dataclass
class Star:
    """The five gold tables plus silver orders (for status reports).

    With ``groups`` (:func:`~ledgerlake.plans.buyers.buyer_groups`), the sales and
    orders name one customer of each group only, and ``copies`` says for how many
    rows each row stands.  The figures per customer in
    ``analysis``, ``models`` and ``recommendations``, and all of ``reports``, take both forms.
    """

    fact_sales: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_stores: DataFrame
    dim_date: DataFrame
    orders: DataFrame
    groups: DataFrame | None = None

    def for_each_customer(self, df: DataFrame) -> DataFrame:
        """``df`` with a row for each customer for whom its ``customer_id`` stands."""
        if self.groups is None:
            return df
        members = self.groups.select("buyer_id", F.col("customer_id").alias("_member"))
        joined = df.join(members, df["customer_id"] == members["buyer_id"], "left")
        return joined.select(*[F.col("_member").alias(c) if c == "customer_id" else df[c] for c in df.columns if c != COPIES])

    def customers_by_buyer(self) -> DataFrame:
        """The customer dimension with ``buyer_id``, the number that stands for a customer in the sales."""
        if self.groups is None:
            return self.dim_customers.withColumn("buyer_id", F.col("customer_id"))
        return self.dim_customers.join(self.groups.select("customer_id", "buyer_id"), "customer_id")

    def with_members(self, df: DataFrame) -> DataFrame:
        """``df`` with ``members``, the number of customers for whom its ``customer_id`` stands."""
        if self.groups is None:
            return df.withColumn("members", F.lit(1).cast("long"))
        return df.join(self.groups.where("customer_id = buyer_id").select("customer_id", "members"), "customer_id")


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_COLUMNS)


def dim_products(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def dim_stores(stores: DataFrame) -> DataFrame:
    return stores.select(*STORE_COLUMNS)


def fact_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines joined to their orders, with exact line revenue (as a double), and the orders' ``copies`` if they have them."""
    copies = [c for c in orders.columns if c == COPIES]
    lines = order_items.select("item_id", "order_id", "product_id", "quantity", "price")
    heads = orders.select("order_id", "customer_id", "store_id", F.col("order_date").alias("date"), *copies)
    joined = lines.join(heads, "order_id", "inner")
    return joined.select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "store_id",
        "date",
        "quantity",
        "price",
        line_revenue_amount("quantity", "price").alias("revenue"),
        *copies,
    )


def revenue_sum(sales: DataFrame) -> Column:
    """The exact sum of ``revenue``, to which a row that stands for several ``copies`` adds as often."""
    if COPIES not in sales.columns:
        return money_sum("revenue")
    return money_sum(F.col("revenue").cast(MONEY_DECIMAL) * F.coalesce(F.col(COPIES), F.lit(1).cast("long")))


def line_count(sales: DataFrame) -> Column:
    """The number of sales, to which a row that stands for several ``copies`` adds as many."""
    return copies_sum() if COPIES in sales.columns else F.count(F.lit(1))


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date with month, quarter and year."""
    dates = fact.where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select("date", *date_parts("date"))
