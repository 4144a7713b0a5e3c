"""First-occurrence deduplication and its rejects.

"First" means first in file order: the smallest (source_file, file_position).
``keep_first`` is a row_number() = 1 filter, which Spark plans with a partial
WindowGroupLimit *before* the shuffle: every map task forwards at most one
row per key, so a key repeated across a third of the table still reaches its
reducer as one row per map task instead of piling up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.raw import FILE_POSITION, SOURCE_FILE

FILE_ORDER = (SOURCE_FILE, FILE_POSITION)


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column] = FILE_ORDER) -> DataFrame:
    """One row per ``key`` value: the first by ``order``; NULL keys form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_occurrence", F.row_number().over(window)).where("_occurrence = 1").drop("_occurrence")


def later_occurrences(
    df: DataFrame, key: str, payload: Sequence[str], order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Rows that ``keep_first`` discards, each compared with its kept row.

    Returns the rejected rows with ``exact_copy``: true when every payload
    column equals the kept row's (NULL equal to NULL).  The kept rows are
    found with :func:`keep_first`, then joined back on the key.  They are kept
    in a checkpoint, so that both sides of the join come straight from a
    shuffle: only then can AQE split a key that very many rows share.
    """
    first = keep_first(df.select(key, *payload, *order), key, order).select(
        F.col(key).alias("_kept_key"),
        *[F.col(c).alias(f"_kept_{c}") for c in (*payload, *order)],
    )
    first = checkpointed(first)
    joined = df.join(first, df[key] == first["_kept_key"], "inner")
    is_later = F.lit(False)
    for c in order:
        is_later = is_later | (F.col(c) != F.col(f"_kept_{c}"))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"_kept_{c}"))
    return joined.where(is_later).select(*df.columns, same.alias("exact_copy"))
