"""Why the revenue reports disagree: the lines each one misses, and those it counts more than once.

Reports drop sales without a date, product or store, and count a line again for
every namesake of its buyer, every product that shares its title and every repeated
order, product or store number.  How often a line enters a report is the product of
a few counts, so they are carried as weights and the lines never multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY_DECIMAL, coerce_quantity, lenient_amount, line_revenue, money_sum, strict_long
from ..functions.text import trim_text
from ..session import checkpointed
from .silver import first_order_items
from .warehouse import Warehouse


def report_revenue_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Per report: the revenue of all lines, of those it misses, of repeats, and its own.

    The last is the first, less the second, plus the third.
    """
    stores = warehouse.gold["dim_stores"].groupBy("store_id").agg(F.count("*").alias("stores"))
    dated = F.col("order_date").isNotNull()
    # Both are stored, as only then can a number or title that very many lines share be split among tasks.
    orders = checkpointed(
        warehouse.silver["orders"].join(stores, "store_id", "left").groupBy("order_id").agg(
            F.count("*").alias("orders"),
            F.count_if(dated).alias("dated_orders"),
            F.coalesce(F.sum(F.when(dated, F.col("stores"))), F.lit(0)).alias("regional_orders"),
        )
    )
    products = warehouse.gold["dim_products"]
    repeats = products.groupBy("product_id").agg(F.count("*").alias("repeats"))
    titles = checkpointed(
        products.where("title is not null").join(repeats, "product_id").groupBy("title")
        .agg(F.count("*").alias("products"), F.sum("repeats").alias("product_rows"))
    )

    revenue = line_revenue(coerce_quantity("qty"), lenient_amount("price"))
    lines = (
        first_order_items(warehouse.bronze["order_items"])
        .select(strict_long("order_ref", "order_ref").alias("order_id"), trim_text("product").alias("title"), revenue.cast("double").alias("revenue"))
        .groupBy("order_id", "title").agg(F.coalesce(money_sum("revenue"), F.lit(0).cast(MONEY_DECIMAL)).alias("revenue"))
        .join(orders, "order_id", "left").join(titles, "title", "left")
    )
    known = lambda name, otherwise=0: F.coalesce(F.col(name), F.lit(otherwise))
    times = {
        "gold_fact_sales": known("orders") * known("products", 1),
        "monthly_revenue": known("dated_orders") * known("products", 1),
        "revenue_by_product": known("orders") * known("product_rows"),
        "quarterly_region_revenue": known("regional_orders") * known("products", 1),
    }
    sums = []
    for report, count in times.items():
        n = count.cast("decimal(18,0)")
        parts = {
            "line_revenue": F.col("revenue"),
            "missing_revenue": F.when(n == 0, F.col("revenue")),
            "repeated_revenue": F.when(n > 1, (n - 1) * F.col("revenue")),
            "report_revenue": n * F.col("revenue"),
        }
        sums.append(F.struct(F.lit(report).alias("report"), *(F.coalesce(money_sum(part).cast("double"), F.lit(0.0)).alias(name) for name, part in parts.items())))
    return lines.agg(F.array(*sums).alias("reports")).select(F.inline("reports"))
