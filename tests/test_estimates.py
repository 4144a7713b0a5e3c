"""Jobs without one exact answer, checked against brute-force counts.

Exact values come from the DuckDB statements of the warehouse; each estimate
must respect the error bound it promises, and the graph, pivot, SQL-runner and
suite jobs must equal a plain recomputation.
"""

import bisect
import datetime
import json
import os
from collections import defaultdict

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.plans.warehouse_sql import ORACLE_SQL, _q
from ledgerlake.sources.raw import RAW_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for table in RAW_TABLES.values():
        con.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{sf_dir}/{table.stem}.parquet'")
    return con


def _rank_ok(sorted_values, value, q, tolerance):
    """True when ``value`` sits in ``sorted_values`` at a 1-based rank within ``tolerance`` of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= tolerance


def test_distinct_buyers_within_five_percent(spark, duck, sf_dir):
    exact = dict(
        duck.sql(
            _q(
                "SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT customer_id) FROM fact "
                "WHERE date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
            )
        ).fetchall()
    )
    got = jobs.approx_distinct_customers_by_month(spark, sf_dir).collect()
    assert sorted(r["month"] for r in got) == sorted(exact)
    for r in got:
        assert abs(r["buyers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_order_value_quantiles_within_one_percent_of_rank(spark, duck, sf_dir):
    values = defaultdict(list)
    rows = duck.sql(
        _q(
            ", per AS (SELECT s.region, f.order_id, sum(f.money) AS v FROM fact f "
            "JOIN silver_stores s ON s.store_id = f.store_id WHERE f.money IS NOT NULL GROUP BY 1, 2) "
            "SELECT region, CAST(v AS DOUBLE) FROM per"
        )
    ).fetchall()
    for region, v in rows:
        values[region].append(v)
    got = jobs.approx_order_value_quantiles_by_region(spark, sf_dir).collect()
    assert sorted(r["region"] for r in got) == sorted(values)
    for r in got:
        vs = sorted(values[r["region"]])
        assert r["orders"] == len(vs)
        tol = max(0.01 * len(vs), 1)
        assert _rank_ok(vs, r["p50"], 0.5, tol)
        assert _rank_ok(vs, r["p90"], 0.9, tol)


def test_tier_cutoffs_within_one_percent_of_rank(spark, duck, sf_dir):
    totals = sorted(
        v
        for (v,) in duck.sql(
            _q(
                ", bound AS (SELECT max(date) - INTERVAL 12 MONTH AS lo FROM fact) "
                "SELECT CAST(sum(f.money) AS DOUBLE) FROM fact f JOIN silver_customers c "
                "ON c.customer_id = f.customer_id WHERE f.date >= (SELECT lo FROM bound) "
                "GROUP BY c.customer_id, c.name, c.type HAVING sum(f.money) IS NOT NULL"
            )
        ).fetchall()
    )
    (row,) = jobs.approx_value_tier_cutoffs(spark, sf_dir).collect()
    n = len(totals)
    assert row["customers"] == n
    assert row["low_cut"] <= row["high_cut"]
    tol = max(0.01 * n, 1)
    assert _rank_ok(totals, row["low_cut"], 1 / 3, tol)
    assert _rank_ok(totals, row["high_cut"], 2 / 3, tol)


def test_sampled_top_pairs_are_counted_exactly(spark, duck, sf_dir):
    """Reported pairs carry their exact count, and most of the true top ten are found."""
    exact = {
        (a, b): c
        for a, b, c in duck.sql(
            _q(
                "SELECT p1.title, p2.title, count(*) FROM fact a JOIN fact b "
                "ON a.order_id = b.order_id AND a.product_id < b.product_id "
                "JOIN silver_products p1 ON p1.product_id = a.product_id "
                "JOIN silver_products p2 ON p2.product_id = b.product_id GROUP BY 1, 2"
            )
        ).fetchall()
    }
    got = jobs.approx_top_product_pairs(spark, sf_dir).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        assert r["co_occurrences"] == exact[(r["product_1"], r["product_2"])]
    counts = [r["co_occurrences"] for r in got]
    assert counts == sorted(counts, reverse=True)
    tenth = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert sum(c >= tenth for c in counts) >= 0.8 * len(got)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_identity_groups_match_union_find(spark, duck, sf_dir):
    rows = duck.sql(ORACLE_SQL["silver_customers"]).fetchall()
    ids = {r[0] for r in rows}
    find = _components([(("id", r[0]), ("name", r[1])) for r in rows if r[1] is not None] + [(("id", i), ("id", i)) for i in ids])
    members, names = defaultdict(set), defaultdict(set)
    for cid, name, *_ in rows:
        root = find(("id", cid))
        members[root].add(cid)
        if name is not None:
            names[root].add(name)
    expected = sorted(
        (cid, min(members[find(("id", cid))]), len(members[find(("id", cid))]), len(names[find(("id", cid))]))
        for cid in ids
    )
    got = sorted(tuple(r) for r in jobs.customer_identity_groups(spark, sf_dir).collect())
    assert got == expected


def test_region_series_is_the_quarterly_table_pivoted(spark, duck, sf_dir):
    expected = {(p, reg): v for p, reg, v in duck.sql(ORACLE_SQL["quarterly_region_revenue"]).fetchall()}
    df = jobs.region_series(spark, sf_dir)
    regions = [c for c in df.columns if c != "period"]
    assert sorted(regions) == sorted({reg for _, reg in expected})
    got = df.collect()
    assert sorted(r["period"] for r in got) == sorted({p for p, _ in expected})
    for r in got:
        for reg in regions:
            want = expected.get((r["period"], reg))
            assert (r[reg] is None) == (want is None)
            if want is not None:
                assert r[reg] == pytest.approx(want, abs=1e-6)


def _plain(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v
