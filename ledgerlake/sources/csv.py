"""Headered CSV exports: every column read as text, in file order.

The shop's exports arrive as UTF-8, comma-separated files with a header.
Fields holding commas, quotes or line breaks are quoted with doubled inner
quotes; an empty field means "no value".  Types are never inferred: the
cleaning jobs decide how text becomes numbers and dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read a headered CSV file (or folder/glob) with every column as text.

    With ``columns`` the header must name exactly those columns, and the file
    is read with that all-text schema, so no inference pass runs.  A missing
    path fails with Spark's path-not-found error.  ``multi_line`` allows
    quoted line breaks but reads each file in one task; exports known to hold
    none can pass False so large files split across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as headered CSV part files; NULL and '' become an empty field."""
    (
        df.write.mode("errorifexists")
        .options(header="true", quote='"', escape='"', quoteAll="false", emptyValue="", nullValue="")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .option("lineSep", "\n")
        .csv(path)
    )
