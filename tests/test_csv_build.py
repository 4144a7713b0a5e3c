"""Building from CSV exports, and keeping the warehouse at one lasting place."""

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources.csv import write_csv
from ledgerlake.sources.raw import FILE_POSITION, RAW_TABLES, read_raw, read_source


@pytest.fixture(scope="module")
def exports(spark, data_dir, tmp_path_factory):
    """The same exports as Parquet and as CSV, empty text being NULL in both."""
    folder = str(tmp_path_factory.mktemp("exports"))
    kinds = {kind: {name: f"{folder}/{name}.{kind}" for name in RAW_TABLES} for kind in ("csv", "parquet")}
    for name, table in RAW_TABLES.items():
        rows = read_source(spark, f"{data_dir}/sf0.001", name).orderBy(FILE_POSITION)
        rows = rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in table.columns))
        rows.write.parquet(kinds["parquet"][name])
        write_csv(rows.toDF(*table.headers), kinds["csv"][name])
    return kinds


def test_positions_grow_along_a_file_read_in_splits(spark, scratch_dir):
    table = RAW_TABLES["stores"]
    rows = spark.range(5000).selectExpr("cast(id as string)", "''", "''", "''").toDF(*table.headers)
    write_csv(rows.coalesce(1), f"{scratch_dir}/stores.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_raw(spark, f"{scratch_dir}/stores.csv", table, multi_line=False)
        assert read.rdd.getNumPartitions() > 3
        found = read.select("store_ref", FILE_POSITION).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r[FILE_POSITION] for r in found}) == 5000
    assert [int(r.store_ref) for r in sorted(found, key=lambda r: r[FILE_POSITION])] == list(range(5000))
