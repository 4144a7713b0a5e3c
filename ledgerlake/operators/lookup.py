"""Resolving typed text to dimension keys.

Lookups are left equi-joins on exact (case-sensitive) text.  The dimensions
are not deduplicated, so a text held by k dimension rows yields k rows: that
multiplication is the documented behaviour and is preserved.  The planner
broadcasts a dimension only when its measured size is under the broadcast
threshold; otherwise it shuffles both sides, and AQE splits a hot text
(the heavy buyer, the best-selling title) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(df: DataFrame, text: Column, dim: DataFrame, dim_text: str, dim_id: str, out: str) -> DataFrame:
    """Left join ``df`` to ``dim`` where ``dim[dim_text] == text``; adds ``out``.

    No match gives NULL; k matches give k rows.
    """
    probe = f"_{out}_probe"
    side = dim.where(F.col(dim_text).isNotNull()).select(
        F.col(dim_text).alias(f"_{out}_text"), F.col(dim_id).alias(out)
    )
    left = df.withColumn(probe, text)
    joined = left.join(side, left[probe] == side[f"_{out}_text"], "left")
    return joined.drop(probe, f"_{out}_text")


def lookup_first_match(
    df: DataFrame,
    candidates: list[tuple[str, Column]],
    dim: DataFrame,
    dim_text: str,
    dim_id: str,
    out: str,
    matched_by: str | None = None,
) -> DataFrame:
    """Try several spellings in turn; the first spelling with a match wins.

    One left join per candidate spelling (each may multiply rows; every
    pairing of matches yields its own row), then ``out`` is the first
    non-NULL id in candidate order.  With ``matched_by`` the name of the
    winning spelling is kept in that column (NULL when nothing matched).
    """
    current = df
    ids = []
    for label, text in candidates:
        col = f"_{out}_{label}"
        current = lookup_key(current, text, dim, dim_text, dim_id, col)
        ids.append((label, col))
    result = current.withColumn(out, F.coalesce(*[F.col(c) for _, c in ids]))
    if matched_by:
        which = F.lit(None).cast("string")
        for label, col in reversed(ids):
            which = F.when(F.col(col).isNotNull(), F.lit(label)).otherwise(which)
        result = result.withColumn(matched_by, which)
    return result.drop(*[c for _, c in ids])
