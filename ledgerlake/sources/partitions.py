"""Stored tables of which a load replaces single partitions, for all readers at once.

``<root>/<table>/written=<load>/<column>=<value>/`` holds a partition as one load
wrote it, and is never changed.  The load's entry below ``<root>/loads`` is written
last.  It says which folder now holds each partition of every table, so readers see
all changes of a load or none, and a load that fails changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The folder of rows that have no value in the partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTables:
    """The tables below ``root``, as the last complete load left them.

    Two loads at a time are not meant: the one that ends last fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        complete = self._files.globStatus(self._path(f"{self.root}/loads/*/_SUCCESS")) or ()
        last = max((status.getPath().getParent().getName() for status in complete), default=None)
        self.labels: list[str] = []
        self._tables: dict[str, dict] = {}
        if last:
            entry = json.loads(spark.read.text(f"{self.root}/loads/{last}", wholetext=True).first()[0])
            self.labels, self._tables = entry["labels"], entry["tables"]
        self._folder = f"written={len(self.labels) + 1}-{uuid.uuid4().hex[:8]}"

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """The table with what this object wrote so far.  Its columns are those written."""
        held = self._tables[table]
        schema = T.StructType.fromJson(held["schema"])
        if not held["partitions"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        paths = [f"{base}/{folder}/{partition}" for partition, folder in held["partitions"].items()]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)

    def write(self, table: str, rows: DataFrame, by: str, emptied: Iterable[str] = ()) -> DataFrame:
        """Replace each partition, a value of ``by``, that ``rows`` has rows for; returns the table.

        ``emptied`` names partitions to replace even if no row is left for them.
        A load writes each table once.
        """
        base = f"{self.root}/{table}/{self._folder}"
        rows.write.partitionBy(by).parquet(base)
        written = [status.getPath().getName() for status in self._files.listStatus(self._path(base))]
        before = self._tables.get(table, {"partitions": {}})["partitions"]
        kept = {partition: folder for partition, folder in before.items() if partition not in {f"{by}={value}" for value in emptied}}
        partitions = kept | {name: self._folder for name in written if name.startswith(f"{by}=")}
        self._tables[table] = {"schema": rows.schema.jsonValue(), "partitions": partitions}
        return self.read(table)

    def commit(self, label: str) -> None:
        """Show readers what this object wrote.  ``label`` is kept in ``labels``."""
        self.labels.append(label)
        entry = json.dumps({"labels": self.labels, "tables": self._tables})
        self.spark.createDataFrame([(entry,)], "entry string").coalesce(1).write.text(f"{self.root}/loads/{len(self.labels):010d}")
        self._folder = f"written={len(self.labels) + 1}-{uuid.uuid4().hex[:8]}"
