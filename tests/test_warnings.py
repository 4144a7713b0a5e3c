"""The warning about orders without a resolved customer."""

import pytest

from ledgerlake import jobs

TABLES = {
    "src_customers": "select '1' customer_ref, 'Ann Lee' full_name, 'X' city, '2020-01-01' registration_date, 'Private' customer_type",
    "src_stores": "select '1' store_ref, 'S' title, 'X' city, 'North' region",
    "src_products": "select '1' product_ref, 'Tea' title, 'drinks' category, '1' cost",
    "src_order_items": "select '1' item_ref, '1' order_ref, 'Tea' product, '1' qty, '2' price",
}


@pytest.mark.parametrize("buyer, unresolved", [("Ann Lee", 0), ("Nobody Known", 1)])
def test_unresolved_orders_are_warned_about(spark, scratch_dir, caplog, buyer, unresolved):
    orders = f"select '1' order_ref, '{buyer}' customer_name, '1.0' store_ref, '2024-01-01' order_date, 'new' status"
    for name, query in {**TABLES, "src_orders": orders}.items():
        spark.sql(query).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    row = jobs.unresolved_customer_audit(spark, scratch_dir).first()
    assert (row.total_orders, row.unresolved_orders) == (1, unresolved)
    assert ("no resolved customer" in caplog.text) == bool(unresolved)
