"""Storing and reading warehouse layers as Parquet tables.

A :class:`TableStore` is a root folder with one sub-folder per layer
(``bronze``, ``silver``, ``gold``, ...) and one Parquet table per name.  Every
write replaces the table (``mode("overwrite")``), so a rerun never adds rows
and a table left half-written by a stopped run is replaced whole.  The row
count of each write is observed during the write itself, so auditing costs no
second pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    written: dict[tuple[str, str], int] = field(default_factory=dict)
    metrics: dict[tuple[str, str], dict] = field(default_factory=dict)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        metrics: dict[str, Column] | None = None,
        rows: Column | None = None,
    ) -> DataFrame:
        """Replace ``layer.name`` with ``df``; returns the stored table, read back.

        The row count, and any extra aggregate ``metrics``, are taken with an
        :class:`Observation` while writing (kept in ``self.metrics``).  ``rows``
        counts them where stored rows stand for several.
        """
        obs = Observation(f"{layer}_{name}_rows")
        extra = [expr.alias(key) for key, expr in (metrics or {}).items()]
        observed = df.observe(obs, (F.count(F.lit(1)) if rows is None else rows).alias("rows"), *extra)
        writer = observed.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        values = obs.get
        self.written[(layer, name)] = int(values["rows"])
        self.metrics[(layer, name)] = values
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(layer, name) + "/_SUCCESS")
        return bool(hpath.getFileSystem(conf).exists(hpath))

    def row_count(self, layer: str, name: str) -> int:
        """Rows of a stored table (from the write's observation when known)."""
        key = (layer, name)
        if key not in self.written:
            self.written[key] = self.read(layer, name).count()
        return self.written[key]
