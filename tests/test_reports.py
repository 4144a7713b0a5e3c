import datetime

from pyspark.sql import functions as F

from ledgerlake.plans import analysis
from ledgerlake.plans.gold import FACT_COLUMNS, Star

FACT_SCHEMA = (
    "item_id long, order_id long, customer_id long, product_id long, store_id long, date date,"
    " quantity int, price double, revenue double"
)
d = datetime.date


def star_of(spark, fact, customers=(), products=(), stores=(), orders=()):
    return Star(
        fact_sales=spark.createDataFrame(list(fact), FACT_SCHEMA),
        dim_customers=spark.createDataFrame(
            list(customers), "customer_id long, name string, city string, registration_date date, type string"
        ),
        dim_products=spark.createDataFrame(list(products), "product_id long, title string, category string, cost double"),
        dim_stores=spark.createDataFrame(list(stores), "store_id long, title string, city string, region string"),
        dim_date=spark.createDataFrame([], "date date, month long, quarter long, year long"),
        orders=spark.createDataFrame(
            list(orders), "order_id long, customer_id long, store_id long, order_date date, status string"
        ),
    )


def line(item, order, customer, product, store, date, revenue, qty=1):
    money = None if revenue is None else float(revenue)
    return (item, order, customer, product, store, date, qty, money, money)


def test_trailing_year_keeps_the_bound_and_drops_the_day_before(spark):
    fact = [
        line(1, 1, 1, 1, 1, d(2025, 6, 30), 1.0),
        line(2, 2, 2, 1, 1, d(2024, 6, 30), 1.0),
        line(3, 3, 3, 1, 1, d(2024, 6, 29), 1.0),
        line(4, 4, 4, 1, 1, None, 1.0),
    ]
    got = sorted(r.item_id for r in analysis.trailing_year_sales(star_of(spark, fact)).collect())
    assert got == [1, 2]


def test_fact_slices_keep_all_columns(spark):
    fact = [line(1, 1, 1, 1, 1, d(2025, 4, 1), 1.0), line(2, 1, 1, 1, 1, d(2025, 3, 1), 1.0)]
    got = analysis.latest_quarter_sales(star_of(spark, fact))
    assert tuple(got.columns) == FACT_COLUMNS
    assert [r.item_id for r in got.collect()] == [1]
    assert got.where(F.col("date") < d(2025, 4, 1)).count() == 0


def test_order_gaps_count_purchase_days(spark):
    orders = [
        (1, 10, 1, d(2024, 1, 1), "delivered"),
        (2, 10, 1, d(2024, 1, 1), "cancelled"),  # same day: one purchase day
        (3, 10, 2, d(2024, 1, 4), "delivered"),
        (4, 10, 2, d(2024, 1, 14), "delivered"),
        (5, 10, 2, None, "delivered"),  # undated: left out
        (6, 20, 1, d(2024, 3, 1), "delivered"),  # one purchase day: no gap
        (7, None, 1, d(2024, 3, 2), "delivered"),  # unknown buyer: left out
        (8, 30, 1, d(2024, 5, 9), "delivered"),
        (9, 30, 1, d(2024, 5, 2), "delivered"),
    ]
    star = star_of(spark, [], orders=orders)
    got = {r["customer_id"]: r.asDict() for r in analysis.customer_order_gaps(star).collect()}
    assert set(got) == {10, 30}
    assert got[10] == {
        "customer_id": 10, "purchase_days": 3, "gaps": 2, "median_gap_days": 6.5, "longest_gap_days": 10
    }
    assert got[30] == {"customer_id": 30, "purchase_days": 2, "gaps": 1, "median_gap_days": 7.0, "longest_gap_days": 7}


def test_cross_city_revenue_skips_unknown_cities(spark):
    fact = [
        (1, 1, 10, 5, 1, d(2024, 1, 1), 1, 2.0, 2.0),  # home city: not counted
        (2, 2, 10, 5, 2, d(2024, 1, 2), 2, 1.5, 3.0),
        (3, 2, 10, 6, 2, d(2024, 1, 2), 1, 0.25, 0.25),
        (4, 3, 20, 5, 2, d(2024, 1, 3), 1, 4.0, 4.0),
        (5, 4, 30, 5, 2, d(2024, 1, 3), 1, 9.0, 9.0),  # buyer city unknown
        (6, 5, None, 5, 2, d(2024, 1, 3), 1, 9.0, 9.0),  # buyer unknown
    ]
    customers = [(10, "a", "Rome", None, "retail"), (20, "b", "Oslo", None, "retail"), (30, "c", None, None, "retail")]
    stores = [(1, "s1", "Rome", "South"), (2, "s2", "Milan", "North")]
    star = star_of(spark, fact, customers=customers, stores=stores)
    got = sorted(tuple(r) for r in analysis.cross_city_revenue(star).collect())
    assert got == [("Oslo", "Milan", 4.0, 1, 1), ("Rome", "Milan", 3.25, 1, 1)]


def test_weekday_revenue_per_trading_day(spark):
    fact = [
        (1, 1, 10, 5, 1, d(2024, 1, 1), 1, 2.0, 2.0),  # Monday
        (2, 1, 10, 6, 1, d(2024, 1, 1), 1, 1.0, 1.0),
        (3, 2, 10, 5, 1, d(2024, 1, 8), 1, 0.5, 0.5),  # Monday again
        (4, 3, 20, 5, 1, d(2024, 1, 7), 1, 4.0, 4.0),  # Sunday
        (5, 4, 20, 5, 1, None, 1, 9.0, 9.0),  # undated: left out
    ]
    star = star_of(spark, fact)
    got = sorted(tuple(r) for r in analysis.weekday_revenue(star).collect())
    assert got == [(1, 3.5, 2, 3, 2, 1.75), (7, 4.0, 1, 1, 1, 4.0)]


def test_product_repeat_rate_counts_orders_not_lines(spark):
    fact = [
        (1, 1, 10, 5, 1, d(2024, 1, 1), 1, 1.0, 1.0),
        (2, 1, 10, 5, 1, d(2024, 1, 1), 1, 1.0, 1.0),  # second line, same order: not a repeat
        (3, 2, 20, 5, 1, d(2024, 1, 2), 1, 1.0, 1.0),
        (4, 3, 20, 5, 1, d(2024, 2, 2), 1, 1.0, 1.0),  # second order: a repeat buyer
        (5, 4, 30, 5, 1, d(2024, 2, 3), 1, 1.0, 1.0),
        (6, 5, None, 5, 1, d(2024, 2, 3), 1, 1.0, 1.0),  # unknown buyer: left out
        (7, 6, 10, None, 1, d(2024, 2, 4), 1, 1.0, 1.0),  # unknown product: left out
        (8, 6, 10, 6, 1, d(2024, 2, 4), 1, 1.0, 1.0),
    ]
    star = star_of(spark, fact)
    got = sorted(tuple(r) for r in analysis.product_repeat_rate(star).collect())
    assert got == [(5, 3, 1, 33.33), (6, 1, 0, 0.0)]
