"""Small raw exports built by the tests, with file positions, in the shape of the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerlake.sources.raw import FILE_POSITION, RAW_TABLES, SOURCE_FILE


def raw_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Rows of one export as text columns, positioned in the given order."""
    cols = RAW_TABLES[name].columns
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    full = T.StructType(
        [*schema.fields, T.StructField(SOURCE_FILE, T.StringType()), T.StructField(FILE_POSITION, T.LongType())]
    )
    positioned = [(*row, f"{name}.parquet", i) for i, row in enumerate(rows)]
    return spark.createDataFrame(positioned, full).repartition(3).select(*cols, SOURCE_FILE, F.col(FILE_POSITION))
