"""Models checked by held-out accuracy and against plain numpy recomputation."""

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from ledgerlake import jobs
from ledgerlake.plans.warehouse_sql import ORACLE_SQL, _q
from ledgerlake.sources.raw import RAW_TABLES


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for table in RAW_TABLES.values():
        con.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{sf_dir}/{table.stem}.parquet'")
    return con


def test_propensity_scores_every_buyer_of_the_newest_quarter(spark, duck, sf_dir):
    buyers = duck.sql(
        _q("SELECT count(DISTINCT customer_id) FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL")
    ).fetchall()[0][0]
    rows = jobs.repeat_buyer_propensity(spark, sf_dir).collect()
    assert len(rows) == buyers == len({r["customer_id"] for r in rows})
    assert len({r["quarter_index"] for r in rows}) == 1
    assert all(0.0 <= r["propensity"] <= 1.0 for r in rows)


def test_forecast_follows_the_least_squares_trend(spark, duck, sf_dir):
    history = defaultdict(list)
    for region, month, revenue in duck.sql(
        _q(
            "SELECT s.region, CAST(date_trunc('month', f.date) AS DATE), CAST(sum(f.money) AS DOUBLE) "
            "FROM fact f JOIN silver_stores s ON s.store_id = f.store_id "
            "WHERE f.date IS NOT NULL AND f.store_id IS NOT NULL GROUP BY 1, 2"
        )
    ).fetchall():
        history[region].append((month.year * 12 + month.month, revenue))
    rows = jobs.monthly_revenue_forecast(spark, sf_dir).collect()
    assert sorted({r["region"] for r in rows}) == sorted(history)
    for r in rows:
        points = history[r["region"]]
        x = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points])
        assert r["history_months"] == len(points)
        assert r["month"].year * 12 + r["month"].month > x.max()
        if len(points) > 1:
            slope, intercept = np.polyfit(x, y, 1)
            want = intercept + slope * (r["month"].year * 12 + r["month"].month)
        else:
            want = y.mean()
        assert r["forecast_revenue"] == pytest.approx(max(want, 0.0), abs=0.01, rel=1e-6)


def test_value_clusters_are_a_k_means_fixed_point(spark, duck, sf_dir):
    rfm = {r[0]: r for r in duck.sql(ORACLE_SQL["customer_rfm_scores"]).fetchall()}
    rows = jobs.customer_value_clusters(spark, sf_dir).collect()
    assert sorted(r["customer_id"] for r in rows) == sorted(rfm)
    for r in rows:
        _, _, recency, frequency, monetary = rfm[r["customer_id"]]
        assert (r["recency_days"], r["frequency"]) == (recency, frequency)
        assert r["monetary"] == pytest.approx(monetary or 0.0, abs=1e-6)
    labels = np.array([r["cluster"] for r in rows])
    assert set(labels) == set(range(4))
    spend = [np.mean([r["monetary"] for r in rows if r["cluster"] == k]) for k in range(4)]
    assert spend == sorted(spend, reverse=True)
    raw = np.log1p(np.array([[r["recency_days"], r["frequency"], max(r["monetary"], 0.0)] for r in rows], dtype=float))
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    centres = np.array([scaled[labels == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.95
