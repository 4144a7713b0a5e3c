"""A stored warehouse that takes in later batches of the exports.

A batch can change what is already stored: a new customer also resolves earlier
orders, a new product earlier lines, and a new order brings in lines that came
before it.  Each merge finds the orders and lines that the batch touches, computes
only those anew, and replaces the partitions they lie in.  The result is the
warehouse that one build from all batches would give.

Raw and cleaned rows are kept by the load they ``arrived`` with, sales by their
``sale_quarter``, so that a usual batch replaces the newest quarters only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import quarter_index
from ..functions.text import swap_name_tokens, trim_text
from ..operators.periods import SALE_QUARTER
from ..session import checkpointed
from ..sources.partitions import PartitionedTables
from ..sources.raw import RAW_TABLES, SOURCE_FILE
from . import gold, silver
from .buyers import COPIES, buyer_groups, buyer_orders
from .warehouse import GOLD_NAMES, RAW_NAMES, Warehouse, with_all_customers

ARRIVED = "arrived"
STORED_ORDER_COLUMNS = (*silver.ORDER_COLUMNS, COPIES)


def content_key(raw: Mapping[str, DataFrame]) -> str:
    """A text that tells batches apart by their rows, wherever their files lie."""
    parts = [
        raw[name].agg(F.lit(name).alias("name"), F.count("*").alias("rows"), F.sum(F.xxhash64(*RAW_TABLES[name].columns).cast("decimal(38,0)")).alias("sum"))
        for name in RAW_NAMES
    ]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionAll(part)
    return " ".join(f"{r['name']}:{r['rows']}:{r['sum']}" for r in sorted(counted.collect()))


class MergedWarehouse:
    """The fifteen tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> Warehouse:
        """The tables after the last merge.  The fact also has its partition column, ``sale_quarter``."""
        tables = PartitionedTables(self.spark, self.root)
        columns = {"customers": silver.CUSTOMER_COLUMNS, "stores": silver.STORE_COLUMNS, "products": silver.PRODUCT_COLUMNS,
                   "orders": STORED_ORDER_COLUMNS, "order_items": silver.ORDER_ITEM_COLUMNS}
        return with_all_customers(
            bronze={name: tables.read(f"bronze/{name}").drop(ARRIVED) for name in RAW_NAMES},
            silver_tables={name: tables.read(f"silver/{name}").select(*columns[name]) for name in RAW_NAMES},
            gold_tables={name: tables.read(f"gold/{name}").drop(ARRIVED) for name in GOLD_NAMES},
        )

    def merge(self, raw: Mapping[str, DataFrame]) -> bool:
        """Bring all tables up to date with a batch of the five exports (as ``read_sources`` gives them).

        Rows of earlier batches come first wherever the first occurrence counts.
        A batch whose rows were merged before changes nothing, and the result is
        False.  A merge that fails leaves the tables as they were.
        """
        label = content_key(raw)
        tables = PartitionedTables(self.spark, self.root)
        if label in tables.labels:
            return False
        arrived = F.lit(len(tables.labels) + 1).alias(ARRIVED)
        bronze = {name: tables.write(f"bronze/{name}", raw[name].select("*", arrived), ARRIVED) for name in RAW_NAMES}

        added = {}
        for name, dimension, clean in (
            ("customers", "dim_customers", silver.silver_customers),
            ("products", "dim_products", silver.silver_products),
            ("stores", "dim_stores", silver.silver_stores),
        ):
            rows = clean(raw[name])
            if name == "stores" and "silver/stores" in tables:
                rows = rows.subtract(tables.read("silver/stores").drop(ARRIVED))
            added[name] = rows
            whole = tables.write(f"silver/{name}", rows.select("*", arrived), ARRIVED)
            tables.write(f"gold/{dimension}", whole.where(F.col(ARRIVED) == arrived), ARRIVED)

        # A further name or row of a number also changes who shares the sales under its earlier names.
        customers = tables.read("silver/customers")
        named = customers.join(added["customers"].select("customer_id").distinct(), "customer_id", "left_semi").select("name")
        orders = self._resolve(
            tables, "orders", raw, bronze, named,
            F.array(swap_name_tokens("customer_name"), trim_text("customer_name")),
            lambda rows: buyer_orders(rows, customers, buyer_groups(customers), "order_ref", SOURCE_FILE), STORED_ORDER_COLUMNS,
        )
        lines = self._resolve(
            tables, "order_items", raw, bronze, added["products"].select("title"),
            F.array(trim_text("product")),
            lambda rows: silver.resolved_order_items(rows, tables.read("silver/products")), silver.ORDER_ITEM_COLUMNS,
        )

        all_lines, all_orders = tables.read("silver/order_items"), tables.read("silver/orders")
        if "gold/fact_sales" in tables:
            touched = checkpointed(orders.select("order_id").unionAll(lines.select("order_id")).distinct())
            all_lines, all_orders = (df.join(touched, "order_id", "left_semi") for df in (all_lines, all_orders))
        sales = gold.fact_sales(all_lines, all_orders).withColumn(SALE_QUARTER, quarter_index("date"))
        sales = self._replace(tables, "gold/fact_sales", sales, "order_id", SALE_QUARTER)
        dates = gold.dim_date(sales)
        if "gold/dim_date" in tables:
            dates = dates.subtract(tables.read("gold/dim_date").drop(ARRIVED))
        tables.write("gold/dim_date", dates.select("*", arrived), ARRIVED)
        tables.commit(label)
        return True

    def _resolve(self, tables, name: str, raw, bronze, added: DataFrame, texts: Column, resolve, columns) -> DataFrame:
        """Compute anew the orders or lines that are new or whose ``texts`` match an added name or title."""
        key, rows = RAW_TABLES[name].key, bronze[name]
        if f"silver/{name}" in tables:
            named = rows.select(key, F.explode(texts).alias("text")).join(added.toDF("text"), "text", "left_semi")
            touched = checkpointed(raw[name].select(key).unionAll(named.select(key)).distinct())
            rows = rows.join(touched, key, "left_semi")
        # The load comes before the file in the order that says which occurrence is the first.
        rows = resolve(rows.withColumn(SOURCE_FILE, F.struct(ARRIVED, SOURCE_FILE)))
        return self._replace(tables, f"silver/{name}", rows.select(*columns, key, f"{SOURCE_FILE}.{ARRIVED}"), key, ARRIVED)

    def _replace(self, tables: PartitionedTables, table: str, rows: DataFrame, key: str, by: str) -> DataFrame:
        """Put ``rows`` in the place of all stored rows with the same ``key``; returns them."""
        if table not in tables:
            return tables.write(table, rows, by)
        rows = checkpointed(rows)
        values = [row[0] for row in rows.select(by).distinct().collect()]
        partitions = F.col(by).isin([value for value in values if value is not None])
        if None in values:
            partitions |= F.col(by).isNull()
        others = tables.read(table).where(partitions).join(rows.select(key).distinct(), key, "left_anti")
        tables.write(table, rows.unionByName(others), by)
        return rows
