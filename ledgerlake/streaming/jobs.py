"""Streaming versions of three incremental jobs.

* :func:`stream_order_lines_to_fact` - arriving order-line files become sales
  fact rows (first occurrence of each raw line number across all batches,
  product and order lookups against the static silver tables, exact revenue).
* :func:`stream_dedupe_orders` - arriving order-header files pass each raw
  order number on once.
* :func:`stream_monthly_revenue` - arriving fact rows keep monthly revenue
  and distinct order counts current; backdated rows land in their own month.

Each runs as a Structured Streaming query with a checkpoint location, so a
stopped query restarted on the same folders continues where it stopped.
``trigger(availableNow=True)`` processes everything present and stops,
which suits scheduled incremental runs; a long-running deployment can use a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_start
from ..functions.numbers import MONEY_DECIMAL
from ..plans import gold, silver
from ..plans.buyers import COPIES
from ..sources.raw import FILE_POSITION, RAW_TABLES, SOURCE_FILE
from .first_occurrence import BATCH_COLUMN, first_occurrences, read_batches, write_batch_partition

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the keys seen on the executors' disks, with one bound on memory for all stores of an executor.
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def _text_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TABLES[name].columns])


def read_export_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of one raw export arriving in ``folder``, with file positions."""
    stream = (
        spark.readStream.schema(_text_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    return stream.select(
        *RAW_TABLES[name].columns,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(FILE_POSITION),
    )


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store itself."""
    added = {} if spark.conf.get(STATE_STORE, None) else ROCKSDB
    before = {key: spark.conf.get(key, None) for key in added}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _append(stream: DataFrame, path: str, checkpoint: str, rows: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Store ``rows`` of each batch of ``stream`` at ``path`` until nothing more has arrived."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(rows(batch), path, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    with _state_on_disk(stream.sparkSession):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_order_lines_to_fact(
    spark: SparkSession, lines_folder: str, orders: DataFrame, products: DataFrame, target: str
) -> DataFrame:
    """Append arriving order lines to the sales fact at ``target``/fact_sales.

    ``orders`` and ``products`` are the static silver tables.  Returns the
    fact as stored so far (all batches).  If ``orders`` name one customer for all
    who share them, so does the fact, also with ``copies``.
    """
    shared = [field for field in orders.schema.fields if field.name == COPIES]

    def publish(kept_lines: DataFrame) -> DataFrame:
        typed = silver.silver_order_items(kept_lines, products)
        return gold.fact_sales(typed, orders)

    lines = first_occurrences(read_export_stream(spark, lines_folder, "order_items"), "item_ref")
    _append(lines, f"{target}/fact_sales", f"{target}/_checkpoint_lines", publish)
    return read_batches(spark, f"{target}/fact_sales", T.StructType([*FACT_SCHEMA.fields, *shared])).drop(BATCH_COLUMN)


def stream_dedupe_orders(spark: SparkSession, orders_folder: str, target: str) -> DataFrame:
    """Pass each raw order number on once; returns the passed-on headers so far."""
    orders = first_occurrences(read_export_stream(spark, orders_folder, "orders"), "order_ref")
    _append(orders, f"{target}/orders_once", f"{target}/_checkpoint_orders")
    return read_batches(spark, f"{target}/orders_once", _text_schema("orders")).drop(BATCH_COLUMN)


def stream_monthly_revenue(spark: SparkSession, fact_folder: str, target: str) -> DataFrame:
    """Keep monthly revenue and distinct orders current as fact files arrive.

    The files may name one customer for all who share a sale, with their number as ``copies``.

    One query adds up each batch's revenue per month.  A second one counts the
    orders that a month hadn't seen before, which the state store remembers
    without a time limit, so late rows are never dropped.  Both store one row per
    month and batch, and the monthly view is their sum.
    """
    facts = (
        spark.readStream.schema(T.StructType([*FACT_SCHEMA.fields, T.StructField(COPIES, T.LongType())]))
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(fact_folder)
    )
    dated = facts.where(F.col("date").isNotNull()).withColumn("month", month_start("date"))
    revenue = lambda rows: rows.groupBy("month").agg(gold.revenue_sum(rows).alias("revenue"))
    orders = F.count("order_id").alias("orders")
    new_orders = dated.select("month", "order_id").dropDuplicates()

    revenue_path, orders_path = f"{target}/month_revenue", f"{target}/month_orders"
    _append(dated.select("month", "revenue", COPIES), revenue_path, f"{target}/_checkpoint_revenue", revenue)
    _append(new_orders, orders_path, f"{target}/_checkpoint_orders", lambda batch: batch.groupBy("month").agg(orders))

    per_month = revenue(read_batches(spark, revenue_path, T.StructType.fromDDL(f"month date, revenue {MONEY_DECIMAL}")))
    counted = read_batches(spark, orders_path, T.StructType.fromDDL("month date, orders long")).groupBy("month").agg(F.sum("orders").alias("orders"))
    return per_month.join(counted, "month").select("month", F.col("revenue").cast("double").alias("revenue"), "orders").orderBy("month")
