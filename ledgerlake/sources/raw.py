"""The five raw shop exports and how to read them with their file positions.

Each export is one table of text columns, as Parquet or headered CSV.  Every
raw row also carries where it came from: ``source_file`` and ``file_position``
(in Parquet its 0-based row number, in CSV a number that grows along the file).
File order defines "first occurrence" for deduplication, so it is captured at
the scan, on the executors - no global numbering pass, no single-partition step.

The exports are named by a folder that holds them under their usual names, or
by a mapping from each table's name to its path.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import scan_csv

SOURCE_FILE = "source_file"
FILE_POSITION = "file_position"
POSITION_COLUMNS = (SOURCE_FILE, FILE_POSITION)


@dataclass(frozen=True)
class RawTable:
    """One raw export: its short name, file stem, key column, columns and their headers in CSV."""

    name: str
    stem: str
    key: str
    columns: tuple[str, ...]
    headers: tuple[str, ...]


# The five exports, in build order, with their text columns as delivered.
RAW_TABLES: dict[str, RawTable] = {
    t.name: t
    for t in (
        RawTable("customers", "src_customers", "customer_ref",
                 ("customer_ref", "full_name", "city", "registration_date", "customer_type"),
                 ("CustomerID", "Name", "City", "Registration Date", "Type")),
        RawTable("stores", "src_stores", "store_ref", ("store_ref", "title", "city", "region"),
                 ("Store", "Title", "City", "Region")),
        RawTable("products", "src_products", "product_ref", ("product_ref", "title", "category", "cost"),
                 ("Product", "Title", "Category", "Cost")),
        RawTable("orders", "src_orders", "order_ref",
                 ("order_ref", "customer_name", "store_ref", "order_date", "status"),
                 ("Order", "Customer Name", "Store", "Date", "Status")),
        RawTable("order_items", "src_order_items", "item_ref", ("item_ref", "order_ref", "product", "qty", "price"),
                 ("Item", "Order", "Product", "Qty", "Price")),
    )
}


def raw_path(source_dir: str, name: str) -> str:
    """Path of a raw export's Parquet file below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{RAW_TABLES[name].stem}.parquet"


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``file_position`` from a Parquet scan's metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(FILE_POSITION),
    )


def _read_raw_csv(spark: SparkSession, path: str, table: RawTable, multi_line: bool) -> DataFrame:
    df = scan_csv(spark, path, list(table.headers), multi_line)
    # A task reads about one split's length and a record takes a byte or more, so
    # twice the place where a split starts leaves room for all rows before it.
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return df.select(
        *(F.col(f"`{header}`").alias(column) for header, column in zip(table.headers, table.columns)),
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        (F.col("_metadata.file_block_start") * 2 + row_in_task).alias(FILE_POSITION),
    )


def read_raw(spark: SparkSession, path: str, table: RawTable, multi_line: bool = True) -> DataFrame:
    """Read one raw export as text columns plus its file positions.

    A path that ends in ``.csv`` or ``.csv.gz`` is read as headered CSV, in which
    an empty field is NULL; any other as Parquet.  ``multi_line`` is that of
    :func:`~ledgerlake.sources.csv.scan_csv`.
    """
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return _read_raw_csv(spark, path, table, multi_line)
    df = spark.read.parquet(path)
    missing = [c for c in table.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = [F.col(c).cast("string").alias(c) for c in table.columns]
    scanned = with_file_position(df)
    return scanned.select(*cols, SOURCE_FILE, FILE_POSITION)


def check_sources_exist(spark: SparkSession, paths: dict[str, str]) -> None:
    """Fail before any write when a source is missing (all are checked first)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name, path in paths.items():
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if not hpath.getFileSystem(conf).exists(hpath):
            missing.append(f"{name}: {path}")
    if missing:
        raise FileNotFoundError("missing source tables: " + ", ".join(missing))


def source_paths(sources: str | Mapping[str, str]) -> dict[str, str]:
    """The path of each export, from the folder or the mapping that names them."""
    if isinstance(sources, str):
        return {name: raw_path(sources, name) for name in RAW_TABLES}
    if set(sources) != set(RAW_TABLES):
        raise ValueError(f"sources must name exactly {sorted(RAW_TABLES)}, not {sorted(sources)}")
    return {name: sources[name] for name in RAW_TABLES}


def read_sources(spark: SparkSession, sources: str | Mapping[str, str], multi_line: bool = True) -> dict[str, DataFrame]:
    """All five raw exports, each with file positions; fails at once if one is missing."""
    paths = source_paths(sources)
    check_sources_exist(spark, paths)
    return {name: read_raw(spark, paths[name], RAW_TABLES[name], multi_line) for name in RAW_TABLES}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw export below ``source_dir`` with file positions."""
    return read_raw(spark, raw_path(source_dir, name), RAW_TABLES[name])
