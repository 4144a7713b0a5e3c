"""Every version of the customers' details over successive exports.

Each distinct cleaned row is kept with the exports that held it, so a report can be
repeated with the details that were known then.  Rows of the latest export lie in a
partition of their own; a new export replaces it and adds the rows that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.partitions import NO_VALUE, PartitionedTables
from .silver import CUSTOMER_COLUMNS, silver_customers

_TABLE = "customer_history"


class CustomerHistory:
    """The history kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        """A row per distinct customer row and unbroken run of exports: ``from_export`` to ``to_export``.

        ``to_export`` is null, and ``is_current`` true, for rows of the latest export.
        """
        versions = PartitionedTables(self.spark, self.root).read(_TABLE)
        return versions.select(*CUSTOMER_COLUMNS, "from_export", "to_export", F.col("to_export").isNull().alias("is_current"))

    def at(self, export: int) -> DataFrame:
        """The distinct customer rows that this export held."""
        held = F.coalesce(F.col("to_export") >= export, F.lit(True))
        return self.read().where((F.col("from_export") <= export) & held).select(*CUSTOMER_COLUMNS)

    def load(self, export: int, raw: DataFrame) -> bool:
        """Take in the raw customers of an export; exports are numbered upwards.

        Loading the latest export again changes nothing, and the result is False;
        an older one is refused.  Repeated rows count once.
        """
        tables = PartitionedTables(self.spark, self.root)
        latest = int(tables.labels[-1]) if tables.labels else None
        if latest is not None and export <= latest:
            if export < latest:
                raise ValueError(f"export {export} is older than {latest}, the latest one loaded")
            return False
        none = F.lit(None).cast("int")
        rows = silver_customers(raw).select(*CUSTOMER_COLUMNS, F.lit(export).alias("from_export"), none.alias("to_export"))
        if _TABLE in tables:
            rows = tables.read(_TABLE).where("to_export is null").unionByName(rows)
        # A row held before and now keeps its first export; one held before only has ended.
        runs = rows.groupBy(*CUSTOMER_COLUMNS).agg(F.min("from_export").alias("from_export"), F.max("from_export").alias("last"))
        ended = F.when(F.col("last") < export, F.lit(latest)).cast("int")
        tables.write(_TABLE, runs.select(*CUSTOMER_COLUMNS, "from_export", ended.alias("to_export")), "to_export", emptied=[NO_VALUE])
        tables.commit(str(export))
        return True
