"""Streams over batches that leave nothing to store, with a restart after each."""

from pathlib import Path
from ledgerlake.streaming.jobs import STATE_STORE, stream_dedupe_orders, stream_monthly_revenue, stream_order_lines_to_fact

ORDERS = "order_ref string, customer_name string, store_ref string, order_date string, status string"
LINES = "item_ref string, order_ref string, product string, qty string, price string"


def arrive(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/arriving/{number}")


def test_orders_pass_once_whatever_the_batches_hold(spark, scratch_dir):
    order = lambda ref, status="new": (ref, "A B", "1.0", "2024-01-01", status)
    batches = [[order(""), order(None)], [order("7"), order("8")], [order("7", "again"), order(" ")], [order("9"), order("8", "again")]]
    wanted = [set(), {"7", "8"}, {"7", "8"}, {"7", "8", "9"}]
    for number, (rows, refs) in enumerate(zip(batches, wanted)):
        arrive(spark, scratch_dir, number, rows, ORDERS)
        found = stream_dedupe_orders(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/target").collect()
        assert sorted(r.order_ref for r in found) == sorted(refs)
        assert {r.status for r in found} <= {"new"}


def test_lines_without_a_key_or_an_order_do_not_stop_the_fact(spark, scratch_dir):
    products = spark.createDataFrame([(1, "Tea")], "product_id long, title string")
    orders = spark.sql("select 5L order_id, 1L customer_id, 2L store_id, date'2024-01-02' order_date, 'new' status")
    batches = [[("", "5", "Tea", "1", "2")], [("1", "6", "Tea", "1", "2")], [("2", "5", "Tea", "3", "2.5")], [("2", "5", "Tea", "9", "2.5")]]
    for number, (rows, count) in enumerate(zip(batches, (0, 0, 1, 1))):
        arrive(spark, scratch_dir, number, rows, LINES)
        found = stream_order_lines_to_fact(spark, f"{scratch_dir}/arriving", orders, products, f"{scratch_dir}/target").collect()
        assert [r.revenue for r in found] == [7.5] * count


def test_monthly_revenue_without_dated_sales_is_empty(spark, scratch_dir):
    row = "1L item_id, 5L order_id, 1L customer_id, 1L product_id, 2L store_id, {} date, 1 quantity, 2.5D price, 2.5D revenue"
    for number, (date, wanted) in enumerate((("cast(null as date)", []), ("date'2024-03-05'", [2.5]))):
        spark.sql(f"select {row.format(date)}").write.parquet(f"{scratch_dir}/arriving/{number}")
        found = stream_monthly_revenue(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/target").collect()
        assert [r.revenue for r in found] == wanted


def test_months_count_an_order_once_however_late_its_lines_arrive(spark, scratch_dir):
    fact = "cast(id as long) item_id, {} order_id, 1L customer_id, 1L product_id, 2L store_id, date'{}' date, 1 quantity, {}D price, {}D revenue"
    batches = [(5, "2024-03-05", 2.5), (6, "2024-04-01", 1.25), (5, "2024-03-31", 4), (7, "2024-03-01", 0.1)]
    for number, (order, date, price) in enumerate(batches):
        spark.range(2).selectExpr(*fact.format(f"{order}L", date, price, price).split(", ")).coalesce(1).write.parquet(f"{scratch_dir}/arriving/{number}")
        found = stream_monthly_revenue(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/target").collect()
    assert [(r.month.month, r.revenue, r.orders) for r in found] == [(3, 13.2, 2), (4, 2.5, 1)]


def test_months_add_a_sale_for_each_customer_who_shares_it(spark, scratch_dir):
    row = "1L item_id, 5L order_id, 1L customer_id, 1L product_id, 2L store_id, date'2024-03-05' date, 1 quantity, 2.5D price, 2.5D revenue"
    spark.sql(f"select {row}, 3L copies").write.parquet(f"{scratch_dir}/arriving/0")
    spark.sql(f"select {row}").write.parquet(f"{scratch_dir}/arriving/1")
    found = stream_monthly_revenue(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/target").collect()
    assert [(r.revenue, r.orders) for r in found] == [(10.0, 1)]


def test_the_fact_keeps_a_line_once_for_all_who_share_its_order(spark, scratch_dir):
    products = spark.createDataFrame([(1, "Tea")], "product_id long, title string")
    orders = spark.sql("select 5L order_id, 1L customer_id, 2L store_id, date'2024-01-02' order_date, 'new' status, 3L copies")
    arrive(spark, scratch_dir, 0, [("2", "5", "Tea", "3", "2.5")], LINES)
    found = stream_order_lines_to_fact(spark, f"{scratch_dir}/arriving", orders, products, f"{scratch_dir}/target").collect()
    assert [(r.revenue, r.copies) for r in found] == [(7.5, 3)]


def test_the_keys_seen_are_kept_on_disk_and_the_session_as_it_was(spark, scratch_dir):
    arrive(spark, scratch_dir, 0, [("7", "A B", "1.0", "2024-01-01", "new")], ORDERS)
    stream_dedupe_orders(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/target")
    assert "RocksDBStateStoreProvider" in Path(f"{scratch_dir}/target/_checkpoint_orders/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE, None) is None
