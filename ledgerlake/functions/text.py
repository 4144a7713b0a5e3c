"""Text cleaning as Column expressions (all JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnLike, as_col

UNKNOWN = "Unknown"


def trim_text(c: ColumnLike) -> Column:
    """Outer spaces removed; case and inner spaces kept; NULL stays NULL."""
    return F.trim(as_col(c))


def fold_case(c: ColumnLike) -> Column:
    """Trimmed and lower-cased (all letters, non-ASCII included)."""
    return F.lower(F.trim(as_col(c)))


def blank_to_null(c: ColumnLike) -> Column:
    """Trimmed text, NULL when empty after trimming."""
    return F.nullif(F.trim(as_col(c)), F.lit(""))


def fill_blank(c: ColumnLike, default: str = UNKNOWN) -> Column:
    """Trimmed text, or ``default`` when NULL or empty after trimming."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def is_blank(c: ColumnLike) -> Column:
    """True when the text is NULL, empty or only spaces."""
    col = as_col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def swap_name_tokens(c: ColumnLike) -> Column:
    """Second then first single-space-separated token, joined by a space, trimmed.

    The split is on the untrimmed text and on exactly one space, so a missing
    token is empty and tokens after the second are lost ('A B C' -> 'B A').
    NULL stays NULL.
    """
    col = as_col(c)
    space = F.lit(" ")
    first = F.split_part(col, space, F.lit(1))
    second = F.split_part(col, space, F.lit(2))
    return F.trim(F.concat(second, space, first))


def status_label(status: ColumnLike) -> Column:
    """Display label: first letter of each space-separated word upper-cased."""
    return F.initcap(as_col(status))
