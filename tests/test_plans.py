"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import os

import pytest

from ledgerlake import jobs

REPORTS = [
    "top_products_by_region",
    "customer_segments",
    "product_pairs",
    "multi_quarter_customers",
    "monthly_revenue",
    "revenue_by_product",
    "quarterly_region_revenue",
    "order_status_breakdown",
    "customer_lifetime_value",
    "basket_product_id_pairs",
    "duplicate_order_rejects",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_nodes(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.monthly_revenue(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical_plan(df)
    customer_scans = [line for line in plan.splitlines() if "src_customers" in line and "ReadSchema" in line]
    assert customer_scans
    for scan in customer_scans:
        schema = scan.split("ReadSchema:")[1]
        assert "registration_date" not in schema and "city" not in schema
