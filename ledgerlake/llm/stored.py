"""Intermediate tables in the cluster's shared folder, and pieces of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        rows, start = batch.num_rows, 0
        if not rows:
            continue
        per_row = max(1, batch.column(column).nbytes // rows)
        step = max(1, max_bytes // per_row)
        while start < rows:
            yield batch.slice(start, step)
            start += step
