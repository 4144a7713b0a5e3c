"""Approximate summaries that stay cheap at very large scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches across map tasks, so no group is ever gathered in one place.
Frequent pairs are counted only among titles that a sample and a bound on the
lines they can share leave in the running.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.numbers import money_sum
from ..operators.pairs import basket_items
from ..session import checkpointed
from .buyers import COPIES
from .gold import Star, line_count
from .reports import product_pairs, trailing_customer_totals

# Relative standard deviation for HyperLogLog++: well inside a 5% error bound.
DISTINCT_RSD = 0.01
# GK accuracy parameter: rank error at most n / accuracy (0.1% of rows).
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_by_month(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month with dated sales to known buyers: estimated distinct buyers."""
    dated = star.fact_sales.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    return dated.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers")
    )


def approx_order_value_quantiles_by_region(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store region: exact order count, approximate median and 90th percentile of order value."""
    per_store = (
        star.fact_sales.where(F.col("revenue").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("order_id", "store_id")
        .agg(money_sum("revenue").alias("_part"))
    )
    joined = per_store.join(star.dim_stores.select("store_id", "region"), "store_id")
    orders = joined.groupBy("region", "order_id").agg(F.sum("_part").cast("double").alias("value"))
    return orders.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select("region", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_value_tier_cutoffs(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate revenue cut-offs splitting trailing-year buyers into three tiers."""
    totals = trailing_customer_totals(star).where(F.col("total").isNotNull())
    return totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx(F.col("total").cast("double"), F.array(F.lit(1 / 3), F.lit(2 / 3)), accuracy).alias("_q"),
    ).select("customers", F.col("_q")[0].alias("low_cut"), F.col("_q")[1].alias("high_cut"))


def approx_top_product_pairs(star: Star, k: int = 10, sample_fraction: float = 0.2) -> DataFrame:
    """The ``k`` most frequent title pairs, counted among the titles that can form one.

    A sample of orders (by a hash of the order id) nominates ``k`` pairs, whose
    exact counts give a mark that the result must reach.  The lines that two
    titles share in all orders are at most the product of their weights, the
    roots of the summed squares of their lines per order, so titles too light to
    reach the mark with any other are left out before the self-join.  Returns
    (product_1, product_2, co_occurrences).
    """
    columns = [c for c in ("order_id", "product_id", COPIES) if c in star.fact_sales.columns]
    fact = checkpointed(star.fact_sales.select(*columns).where("product_id is not null"))
    titles = star.dim_products.select("product_id", "title")

    def only(chosen: DataFrame) -> Star:
        ids = titles.join(chosen.withColumnRenamed("title", "_title"), F.col("title").eqNullSafe(F.col("_title")), "left_semi")
        return replace(star, fact_sales=fact.join(ids.select("product_id"), "product_id", "left_semi"))

    sampled = fact.where(F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < int(sample_fraction * 1_000_000))
    leaders = product_pairs(replace(star, fact_sales=sampled), k)
    named = leaders.select(F.explode(F.array("product_1", "product_2")).alias("title")).distinct()
    counts = [row["co_occurrences"] for row in product_pairs(only(named), k).collect()]
    mark = counts[-1] if len(counts) == k else 0

    squares = basket_items(fact, "order_id", "product_id", line_count(fact)).groupBy("product_id").agg(F.sum(F.col("lines") * F.col("lines")).alias("_s"))
    weights = checkpointed(squares.join(titles, "product_id").groupBy("title").agg(F.sum(F.sqrt("_s")).alias("weight")))
    heaviest = weights.agg(F.max("weight")).first()[0] or 0.0
    return product_pairs(only(weights.where(F.col("weight") * heaviest >= mark * (1 - 1e-9)).select("title")), k)
