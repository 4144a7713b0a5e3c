"""Further sales analyses over the star schema.

Customer value, cohorts, baskets, stores, categories, margins and period
slices.  Like the fixed reports these are lazy DataFrame functions of a
:class:`~ledgerlake.plans.gold.Star`; money is summed exactly in decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, quarter_index, quarter_label
from ..functions.numbers import AMOUNT_DECIMAL, money_sum, percentage, rounded_ratio
from ..operators.pairs import basket_items, pair_counts
from ..operators.periods import latest_quarter, max_anchor, trailing_months
from ..operators.ranking import distributed_rank, top_n_per_group
from ..session import checkpointed
from .gold import FACT_COLUMNS, Star


def _revenue(alias: str = "revenue"):
    return money_sum("revenue").cast("double").alias(alias)


def _dated(star: Star) -> DataFrame:
    return star.fact_sales.where(F.col("date").isNotNull())


def enriched_sales(star: Star) -> DataFrame:
    """Fact rows with customer, product and store descriptions (inner joins).

    Customers come last, so that rows are moved before namesakes multiply them.
    """
    customers = star.customers_by_buyer().select(
        F.col("buyer_id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("type").alias("customer_type")
    )
    products = star.dim_products.select("product_id", F.col("title").alias("product"), "category")
    stores = star.dim_stores.select("store_id", "region")
    joined = star.fact_sales.join(products, "product_id").join(stores, "store_id").join(customers, "customer_id")
    return joined.select(
        "item_id", "order_id", "date", "customer_name", "customer_type", "product", "category", "region",
        "quantity", "revenue",
    )


def customer_lifetime_value(star: Star) -> DataFrame:
    """Every customer row with all-time orders, revenue and first/last sale date.

    The fact is aggregated per customer id first (partial aggregation), then
    joined to the dimension, so a repeated customer row just repeats its totals.
    """
    per = star.fact_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        money_sum("revenue").alias("_revenue"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    joined = star.dim_customers.select("customer_id", "name", "type").join(star.for_each_customer(per), "customer_id", "left")
    return joined.select(
        "customer_id",
        "name",
        "type",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("orders"),
        F.col("_revenue").cast("double").alias("revenue"),
        "first_date",
        "last_date",
    )


def _per_customer(fact: DataFrame, *keys) -> DataFrame:
    """Fact revenue reduced to (customer_id, *keys) before a customer-dimension join.

    Partial aggregation shrinks line-grain rows to one per customer and key
    ahead of the shuffle join; a customer listed twice in the dimension still
    multiplies its totals, as a line-grain join would.
    """
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(
        money_sum("revenue").alias("_revenue")
    )


def _money(alias: str = "revenue"):
    return F.sum("_revenue").cast("double").alias(alias)


def _money_of_rows():
    return (F.col("_revenue") * F.col("_rows")).cast("decimal(38,2)").alias("_revenue")


def _listed(star: Star, *columns) -> DataFrame:
    """(customer_id, *columns, _rows, _customers): what the dimension lists with these values.

    ``customer_id`` is the number in the sales, which may stand for several customers.
    """
    listed = star.customers_by_buyer().groupBy("buyer_id", *columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("customer_id").alias("_customers")
    )
    return listed.withColumnRenamed("buyer_id", "customer_id")


def registration_cohort_revenue(star: Star) -> DataFrame:
    """Revenue and buyers by registration year and sale year."""
    per = _per_customer(_dated(star), F.year("date").cast("long").alias("sale_year"))
    cohorts = _listed(star, F.year("registration_date").cast("long").alias("cohort_year"))
    joined = per.join(cohorts, "customer_id").withColumn("_revenue", _money_of_rows())
    return joined.groupBy("cohort_year", "sale_year").agg(_money(), F.sum("_customers").alias("customers"))


def average_order_value_by_month(star: Star) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each month with sales."""
    per = _dated(star).groupBy(month_start("date").alias("month")).agg(
        money_sum("revenue").alias("_revenue"), F.count_distinct("order_id").alias("orders")
    )
    avg = rounded_ratio("_revenue", "orders")
    return per.select(
        "month",
        F.col("_revenue").cast("double").alias("revenue"),
        "orders",
        avg.alias("avg_order_value"),
    ).orderBy("month")


def region_status_breakdown(star: Star) -> DataFrame:
    """Distinct orders with sales per store region and (non-NULL) order status."""
    statuses = star.orders.where(F.col("status").isNotNull()).select("order_id", "status")
    sales = star.fact_sales.select("order_id", "store_id").distinct()
    joined = sales.join(statuses, "order_id").join(star.dim_stores.select("store_id", "region"), "store_id")
    return joined.groupBy("region", "status").agg(F.count_distinct("order_id").alias("orders"))


def basket_size_distribution(star: Star) -> DataFrame:
    """How many orders have each number of fact lines, and their units."""
    per = star.fact_sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("_units")
    )
    return per.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_units").cast("long").alias("units")
    ).orderBy("lines")


def customer_type_revenue(star: Star) -> DataFrame:
    """Quarterly revenue and buyers per customer type."""
    per = _per_customer(_dated(star), quarter_label("date").alias("period"))
    joined = per.join(_listed(star, "type"), "customer_id").withColumn("_revenue", _money_of_rows())
    return joined.groupBy("type", "period").agg(_money(), F.sum("_customers").alias("customers"))


def _orders_by_home(sold: DataFrame, homes: DataFrame, home: str, *at: str) -> DataFrame:
    """(home, *at, _orders): distinct orders per home of any of their buyers.

    Orders are first counted per set of buyers, so that the many homes of namesakes
    meet one row per set and not each order.
    """
    buyers = sold.groupBy("order_id", *at).agg(F.array_sort(F.collect_set("customer_id")).alias("_buyers"))
    sets = buyers.groupBy("_buyers", *at).agg(F.count(F.lit(1)).alias("_orders"))
    found = sets.withColumn("customer_id", F.explode("_buyers")).join(homes.select("customer_id", home), "customer_id")
    return found.select("_buyers", home, *at, "_orders").distinct().drop("_buyers")


def _sum_by_home(money: DataFrame, orders: DataFrame, *keys: str) -> DataFrame:
    """Revenue, orders and customers per ``keys``, from rows that each hold a part of them."""
    parts = money.select(*keys, _money_of_rows(), "_customers").unionByName(orders, allowMissingColumns=True)
    return parts.groupBy(*keys).agg(
        _money(), F.sum("_customers").alias("customers"), F.sum("_orders").alias("orders")
    )


def city_revenue(star: Star) -> DataFrame:
    """All-time revenue, buyers and orders per customer city."""
    sold = checkpointed(_per_customer(star.fact_sales, "order_id"))
    homes = checkpointed(_listed(star, "city"))
    money = sold.groupBy("customer_id").agg(F.sum("_revenue").alias("_revenue")).join(homes, "customer_id")
    return _sum_by_home(money, _orders_by_home(sold, homes, "city"), "city")


def daily_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and lines per sale date."""
    return (
        _dated(star)
        .groupBy("date")
        .agg(_revenue(), F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"))
        .orderBy("date")
    )


def region_quarter_share(star: Star) -> DataFrame:
    """Each region's percentage of its quarter's store revenue.

    The per-quarter totals are a second, tiny aggregation joined back on the
    period, rather than a window over all regions of a quarter.
    """
    from .reports import quarter_region_totals

    totals = quarter_region_totals(star)
    per_period = totals.groupBy("period").agg(F.sum("revenue").alias("_period_total"))
    joined = totals.join(per_period, "period")
    share = F.when(F.col("_period_total") != 0, percentage("revenue", "_period_total"))
    return joined.orderBy("year", "quarter", "region").select(
        "period", "region", F.col("revenue").cast("double").alias("revenue"), share.alias("share_pct")
    )


def new_vs_returning_customers_by_month(star: Star) -> DataFrame:
    """Per month: distinct buyers, first-time buyers and returning buyers."""
    dated = star.fact_sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    active = dated.select("customer_id", month_start("date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("_first_month"))
    joined = active.join(first, "customer_id")
    counts = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") == F.col("_first_month")).cast("long").alias("new_buyers"),
    )
    return counts.select(
        "month", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers")
    ).orderBy("month")


def product_association_rules(star: Star, min_orders: int = 10) -> DataFrame:
    """Rules 'orders with A also hold B' over baskets of distinct titles.

    Support, confidence and lift for every ordered pair of different titles
    found together in at least ``min_orders`` baskets.  Baskets are reduced to
    distinct (order, title) first, so repeated lines count once.  Titles in fewer
    baskets than that can't be in a rule and are left out before pairs are built.
    """
    titled = star.fact_sales.select("order_id", "product_id").join(
        star.dim_products.select("product_id", "title"), "product_id"
    )
    baskets = checkpointed(basket_items(titled, "order_id", "title").select("order_id", "title"))
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    holding = checkpointed(baskets.groupBy("title").agg(F.count(F.lit(1)).alias("_holding")).where(F.col("_holding") >= min_orders))
    frequent = baskets.join(holding, "title", "left_semi")
    together = pair_counts(frequent, "order_id", "title").where(F.col("baskets") >= min_orders)
    both_ways = together.select(
        F.col("item_1").alias("antecedent"), F.col("item_2").alias("consequent"), F.col("baskets").alias("orders_both")
    ).unionByName(
        together.select(
            F.col("item_2").alias("antecedent"), F.col("item_1").alias("consequent"), F.col("baskets").alias("orders_both")
        )
    )
    ante = holding.select(F.col("title").alias("antecedent"), F.col("_holding").alias("_ante"))
    cons = holding.select(F.col("title").alias("consequent"), F.col("_holding").alias("_cons"))
    joined = both_ways.join(ante, "antecedent").join(cons, "consequent")
    n = n_baskets.cast("double")
    support = F.col("orders_both") / n
    confidence = F.col("orders_both") / F.col("_ante")
    lift = confidence / (F.col("_cons") / n)
    return joined.select(
        "antecedent",
        "consequent",
        F.col("orders_both").cast("long").alias("orders_both"),
        support.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def customer_rfm_scores(star: Star) -> DataFrame:
    """Recency (days to the latest sale), frequency and monetary value per buyer."""
    anchor = max_anchor(star.fact_sales, F.col("date"))
    dated = star.fact_sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    per = dated.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("revenue").alias("_monetary"),
    )
    return star.for_each_customer(per).select(
        "customer_id",
        "last_purchase",
        F.datediff(anchor, F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        F.round("_monetary", 2).cast("double").alias("monetary"),
    )


def latest_quarter_sales(star: Star) -> DataFrame:
    """Fact rows in the newest calendar quarter with any sale."""
    return star.for_each_customer(latest_quarter(star.fact_sales).select(*FACT_COLUMNS))


def trailing_year_sales(star: Star, months: int = 12) -> DataFrame:
    """Fact rows within ``months`` calendar months of the latest sale (inclusive)."""
    return star.for_each_customer(trailing_months(star.fact_sales, months).select(*FACT_COLUMNS))


def basket_product_id_pairs(star: Star) -> DataFrame:
    """Every co-occurring product-id pair: pairs of lines and distinct orders."""
    counts = pair_counts(star.fact_sales, "order_id", "product_id")
    return counts.select(
        F.col("item_1").alias("product_id_1"),
        F.col("item_2").alias("product_id_2"),
        F.col("line_pairs").cast("long").alias("line_pairs"),
        F.col("baskets").cast("long").alias("orders"),
    )


def latest_sale_date(star: Star) -> DataFrame:
    """One row: the newest sale date and its quarter index (year * 4 + quarter)."""
    latest = star.fact_sales.agg(F.max("date").alias("max_date"))
    return latest.select("max_date", quarter_index("max_date").alias("max_quarter_index"))


def store_revenue_rank_by_region(star: Star) -> DataFrame:
    """All-time revenue per store, ranked within its region (ties share a rank).

    Regions are few and can each hold very many stores, so the rank is taken
    from global positions rather than a window that sorts a region in one task.
    """
    per_store = star.fact_sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        money_sum("revenue").alias("_revenue")
    )
    joined = star.dim_stores.select("store_id", "region").join(per_store, "store_id")
    totals = joined.groupBy("region", "store_id").agg(F.sum("_revenue").alias("_revenue"))
    ranked = distributed_rank(totals, ["region"], "_revenue", ["store_id"], "rank_in_region")
    return ranked.select(
        "region", "store_id", F.col("_revenue").cast("double").alias("revenue"), "rank_in_region"
    )


def top_customers_by_store(star: Star, n: int = 3) -> DataFrame:
    """Per store, the customers with the ``n`` best revenue ranks there (ties kept)."""
    sales = star.fact_sales.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
    totals = sales.groupBy("store_id", "customer_id").agg(money_sum("revenue").alias("_revenue"))
    top = top_n_per_group(totals, ["store_id"], [F.col("_revenue").desc_nulls_last()], n, "rank_in_store")
    return top.select("store_id", "customer_id", F.col("_revenue").cast("double").alias("revenue"), "rank_in_store")


def customer_quarter_activity(star: Star) -> DataFrame:
    """Per buyer: distinct quarters, first and last sale date, distinct orders."""
    dated = star.fact_sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    per = dated.groupBy("customer_id").agg(
        F.count_distinct(quarter_index("date")).alias("quarters"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("order_id").alias("orders"),
    )
    return star.for_each_customer(per)


def store_monthly_revenue(star: Star) -> DataFrame:
    """Revenue and distinct orders per store id and month (store need not be listed)."""
    sales = star.fact_sales.where(F.col("date").isNotNull() & F.col("store_id").isNotNull())
    return sales.groupBy("store_id", month_start("date").alias("month")).agg(
        _revenue(), F.count_distinct("order_id").alias("orders")
    )


def per_product_totals(star: Star) -> DataFrame:
    """(product_id, _revenue, _units, _lines): the fact reduced to one row per product.

    Reports by title or category aggregate this first and only then join the
    product dimension, so line-grain rows never shuffle for the join.
    """
    return star.fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        money_sum("revenue").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )


def category_revenue(star: Star) -> DataFrame:
    """All-time revenue, units and joined lines per product category."""
    joined = per_product_totals(star).join(star.dim_products.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("_revenue").cast("double").alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_lines").cast("long").alias("lines"),
    )


def product_margin(star: Star) -> DataFrame:
    """Revenue, cost of goods (quantity x catalogue cost) and margin per product row.

    The fact is reduced to one row per product id before meeting the
    dimension; cost of goods is then cost times the summed quantity.
    """
    per = star.fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        money_sum("revenue").alias("_revenue"), F.sum("quantity").alias("_units")
    )
    dims = star.dim_products.select("product_id", "title", F.col("cost").cast(AMOUNT_DECIMAL).alias("_cost"))
    joined = dims.join(per, "product_id")
    cog_term = F.col("_units").cast("decimal(20,0)") * F.col("_cost")
    totals = joined.groupBy("product_id", "title").agg(
        F.sum("_revenue").alias("_revenue"), F.sum(cog_term).alias("_cog")
    )
    return totals.select(
        "product_id",
        "title",
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_cog").cast("double").alias("cost_of_goods"),
        (F.col("_revenue") - F.col("_cog")).cast("double").alias("margin"),
    )


def cancelled_revenue_share(star: Star, cancelled: str = "cancelled") -> DataFrame:
    """Per month of sale: all revenue, revenue of cancelled orders, and its share in percent.

    The fact keeps the lines of cancelled orders, so every revenue report
    counts them; this shows how much they weigh.  An order number counts as
    cancelled when any of its silver rows has that status (repeated raw keys
    can give one number several rows).  The flags are reduced to one row per
    order number before the join, so no fact line is multiplied.
    """
    flags = star.orders.groupBy("order_id").agg(
        F.coalesce(F.max(F.col("status") == cancelled), F.lit(False)).alias("_cancelled")
    )
    lines = _dated(star).select("order_id", "date", "revenue").join(flags, "order_id", "left")
    per = lines.groupBy(month_start("date").alias("month")).agg(
        money_sum("revenue").alias("_all"),
        F.coalesce(money_sum(F.when(F.col("_cancelled"), F.col("revenue"))), F.lit(0).cast("decimal(38,2)")).alias(
            "_cancelled"
        ),
    )
    return per.select(
        "month",
        F.col("_all").cast("double").alias("revenue"),
        F.col("_cancelled").cast("double").alias("cancelled_revenue"),
        percentage("_cancelled", F.nullif(F.col("_all"), F.lit(0))).alias("cancelled_pct"),
    )


def product_price_drift(star: Star) -> DataFrame:
    """Per product and month of sale: lines, distinct unit prices, lowest and highest price.

    More than one distinct price in a month points to a price change or to
    junk that passed the lenient amount cast.  Lines without a price or a
    product are left out.
    """
    priced = _dated(star).where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    return priced.groupBy("product_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def customer_order_gaps(star: Star) -> DataFrame:
    """Per repeat buyer: purchase days, and the days between consecutive ones.

    Orders on the same day count as one purchase day, so a gap is always at
    least one day.  Every dated order with a known buyer counts, whatever its
    status.  The orders are first reduced to distinct (buyer, day) pairs, so
    the per-buyer window holds at most one row per calendar day however many
    orders a buyer places.  Buyers with a single purchase day have no gap and
    are left out.
    """
    days = (
        star.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    by_buyer = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select(
        "customer_id", F.datediff("order_date", F.lag("order_date").over(by_buyer)).alias("_gap")
    )
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.count("_gap").alias("gaps"),
        F.median("_gap").cast("double").alias("median_gap_days"),
        F.max("_gap").cast("long").alias("longest_gap_days"),
    )
    return star.for_each_customer(per.where(F.col("gaps") > 0))


def cross_city_revenue(star: Star) -> DataFrame:
    """Revenue, orders and buyers per (customer city, store city) where the two differ.

    Shows how much buying happens outside a customer's home city.  Lines
    whose customer or store city is unknown are left out, since a mismatch
    cannot be told.  The fact is reduced to one row per (buyer, store, order)
    before the two dimension joins.
    """
    per = star.fact_sales.where(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull()).groupBy(
        "customer_id", "store_id", "order_id"
    ).agg(money_sum("revenue").alias("_revenue"))
    stores = star.dim_stores.select("store_id", F.col("city").alias("store_city"))
    sold = checkpointed(per.join(stores, "store_id"))
    homes = checkpointed(_listed(star, F.col("city").alias("customer_city")))
    money = sold.groupBy("customer_id", "store_city").agg(F.sum("_revenue").alias("_revenue")).join(homes, "customer_id")
    apart = F.col("customer_city") != F.col("store_city")
    orders = _orders_by_home(sold, homes, "customer_city", "store_city")
    return _sum_by_home(money.where(apart), orders.where(apart), "customer_city", "store_city").select(
        "customer_city", "store_city", "revenue", "orders", "customers"
    )


def weekday_revenue(star: Star) -> DataFrame:
    """Per ISO weekday (1 = Monday ... 7 = Sunday): revenue, orders, lines and trading days.

    ``revenue_per_day`` is the weekday's revenue over the number of distinct
    dates on that weekday with any sale, so weekdays are compared per day
    traded rather than by how often they occur in the data.  The fact is
    reduced to one row per date before the weekday grouping, except for the
    distinct orders, which are counted per weekday directly.
    """
    dated = _dated(star)
    per_day = dated.groupBy("date").agg(money_sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    by_weekday = per_day.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    orders = dated.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    return by_weekday.join(orders, "weekday").select(
        "weekday",
        F.col("_revenue").cast("double").alias("revenue"),
        "orders",
        "lines",
        "trading_days",
        rounded_ratio("_revenue", "trading_days").alias("revenue_per_day"),
    )


def product_repeat_rate(star: Star) -> DataFrame:
    """Per product id: buyers, buyers who bought it in two or more orders, and their share in percent.

    A repurchase rate per product, to tell staples from one-off buys.  Lines
    without a product or a known buyer are left out.  Lines are first
    reduced to distinct orders per (product, buyer), so a product or buyer
    holding many lines reaches the last grouping as one row per pair.
    """
    known = star.fact_sales.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    per = known.groupBy("product_id", "customer_id").agg(F.count_distinct("order_id").alias("_orders"))
    counts = star.with_members(per).groupBy("product_id").agg(
        F.sum("members").alias("buyers"),
        F.sum(F.when(F.col("_orders") > 1, F.col("members")).otherwise(0)).alias("repeat_buyers"),
    )
    return counts.select("product_id", "buyers", "repeat_buyers", percentage("repeat_buyers", "buyers").alias("repeat_pct"))


def category_pair_orders(star: Star) -> DataFrame:
    """(category_1, category_2, orders, share_pct): orders with lines of both categories, out of all orders with sales.

    Lines without a category are left out; a product listed with two categories counts for both.
    """
    categories = star.dim_products.where("category <> ''").select("product_id", "category").distinct()
    held = star.fact_sales.select("order_id", "product_id").distinct().join(categories, "product_id").select("order_id", "category").distinct()
    total = star.fact_sales.agg(F.count_distinct("order_id").alias("_total"))
    pairs = pair_counts(held, "order_id", "category").crossJoin(F.broadcast(total))
    return pairs.select(
        F.col("item_1").alias("category_1"), F.col("item_2").alias("category_2"), F.col("baskets").alias("orders"),
        percentage("baskets", "_total").alias("share_pct"),
    )
