"""Each job against its DuckDB statement at sf0.01 (order-insensitive, doubles to 1e-6)."""

import decimal
import os

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.plans.warehouse_sql import ORACLE_SQL
from ledgerlake.sources.raw import RAW_TABLES


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(data_dir, request):
    """Generated exports, and a small copy carrying nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for table in RAW_TABLES.values():
        con.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{sf_dir}/{table.stem}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_duckdb(spark, duck, sf_dir, name):
    expected = _rows(duck.sql(ORACLE_SQL[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, sf_dir).collect())
    assert got == expected


def test_scan_order_of_duckdb_is_file_order(duck, sf_dir):
    positions = duck.sql(
        f"SELECT file_row_number FROM read_parquet('{sf_dir}/src_orders.parquet', file_row_number=true)"
    ).fetchall()
    assert [p[0] for p in positions] == list(range(len(positions)))
