"""Dates: shape-checked parsing of mixed-format text and calendar parts.

Raw dates come in several layouts.  A layout is chosen by the text's shape
(fixed-width ``LIKE`` patterns where ``_`` is any one character), never by
trial parsing, so '2024-1-5' or '2024' are not silently accepted.  Within a
shape the lenient layouts give NULL for an impossible day, while the strict
day-first layouts fail the job, so a corrupt export cannot pass unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnLike, as_col

ISO_SHAPE = "____-__-__"
SLASHED_SHAPE = "__/__/____"
DOTTED_SHAPE = "__.__.____"
ISO_FORMAT = "yyyy-MM-dd"
SLASHED_FORMAT = "dd/MM/yyyy"
DOTTED_FORMAT = "dd.MM.yyyy"


def _strict_date(text: Column, fmt: str, what: str) -> Column:
    parsed = F.try_to_date(text, fmt)
    failure = F.raise_error(F.concat(F.lit(f"impossible {what} '"), text, F.lit(f"' for {fmt}")))
    return F.coalesce(parsed, failure.cast("date"))


def _day_first(text: Column, fmt: str, strict: bool, what: str) -> Column:
    return _strict_date(text, fmt, what) if strict else F.try_to_date(text, fmt)


def parse_order_date(c: ColumnLike, strict: bool = True) -> Column:
    """Order date text: 'dd/MM/yyyy' or ISO by shape, no trimming; else NULL.

    An impossible ISO day gives NULL; an impossible slashed day fails the job
    (NULL instead when ``strict`` is False).
    """
    raw = as_col(c)
    return (
        F.when(raw.like(SLASHED_SHAPE), _day_first(raw, SLASHED_FORMAT, strict, "order date"))
        .when(raw.like(ISO_SHAPE), F.try_to_date(raw, ISO_FORMAT))
    )


def parse_registration_date(c: ColumnLike, strict: bool = True) -> Column:
    """Registration date text: ISO or 'dd.MM.yyyy' (one trailing space allowed).

    An impossible ISO day gives NULL; an impossible dotted day fails the job
    (NULL instead when ``strict`` is False).  Other shapes give NULL.
    """
    raw = as_col(c)
    dotted = raw.like(DOTTED_SHAPE) | raw.like(DOTTED_SHAPE + " ")
    return (
        F.when(raw.like(ISO_SHAPE), F.try_to_date(raw, ISO_FORMAT))
        .when(dotted, _day_first(F.substring(raw, 1, 10), DOTTED_FORMAT, strict, "registration date"))
    )


def month_start(c: ColumnLike) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(as_col(c), "month")


def quarter_index(c: ColumnLike) -> Column:
    """One increasing integer per calendar quarter: year * 4 + quarter."""
    col = as_col(c)
    return (F.year(col) * 4 + F.quarter(col)).cast("long")


def quarter_label(c: ColumnLike) -> Column:
    """'2024 Q3' style label of the date's calendar quarter."""
    col = as_col(c)
    return F.concat(F.year(col).cast("string"), F.lit(" Q"), F.quarter(col).cast("string"))


def date_parts(c: ColumnLike) -> list[Column]:
    """month, quarter and year of a date, as 64-bit integers."""
    col = as_col(c)
    return [
        F.month(col).cast("long").alias("month"),
        F.quarter(col).cast("long").alias("quarter"),
        F.year(col).cast("long").alias("year"),
    ]
