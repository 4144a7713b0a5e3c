"""Numeric coercions of raw text, as Column expressions.

Amounts are parsed as decimals rather than doubles so that revenue can be
computed and summed exactly to the cent, independent of how rows happen to
be partitioned (double sums change with the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnLike, as_col

# Exact type for amounts in calculations: ten decimals, values below 10^16, so
# that a quantity (int) times an amount stays exact in 38 digits.
AMOUNT_DECIMAL = "decimal(26,10)"
# Exact type for money summed over many rows (cents kept, 10^25 headroom).
MONEY_DECIMAL = "decimal(38,2)"
#: Prices from here on leave no room for the revenue in a money column.
LARGEST_PRICE = 1e26
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_NUMBER = r"^([+-]?)0*([0-9]*)\.?([0-9]?)[0-9]*$"


def strict_long(c: ColumnLike, what: str = "key") -> Column:
    """Integer text (outer spaces ignored) as a 64-bit integer.

    NULL stays NULL; any other text that is not a whole number, or does not fit
    in 64 bits, fails the job with an error naming the value.
    """
    raw = as_col(c)
    text = F.trim(raw)
    value = text.try_cast("long")
    # Most keys are written as numbers print, and need no pattern.
    whole = F.when((value.cast("string") == text) | text.rlike(_INTEGER_TEXT), value)
    failure = F.raise_error(F.concat(F.lit(f"non-integer {what}: '"), raw, F.lit("'")))
    return F.coalesce(whole, F.when(raw.isNotNull(), failure.cast("long")))


def _out_of_range(text: Column, what: str, kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{what} does not fit: '"), text, F.lit("'"))).cast(kind)


def is_integer(c: ColumnLike) -> Column:
    """Whether ``strict_long`` can read the text."""
    text = F.trim(as_col(c))
    return text.rlike(_INTEGER_TEXT) & text.try_cast("long").isNotNull()


def is_number(c: ColumnLike) -> Column:
    """Whether the text, outer spaces ignored, is a decimal number."""
    return F.trim(as_col(c)).rlike(_NUMBER_TEXT)


def lenient_amount(c: ColumnLike, strict: bool = True) -> Column:
    """Decimal text as a double (cost, price), outer spaces ignored; junk gives NULL.

    '12,5', 'n/a', '' and NULL all give NULL.  A number beyond the range of a
    double fails the job with an error naming it (NULL instead when ``strict``
    is False).
    """
    text = F.trim(as_col(c))
    value = text.try_cast("double")
    fitting = F.when(F.abs(value) < float("inf"), value)
    return F.when(is_number(c), F.coalesce(fitting, _out_of_range(text, "amount", "double")) if strict else fitting)


def coerce_quantity(c: ColumnLike, default: int = 1, strict: bool = True) -> Column:
    """Quantity text rounded half away from zero to an int; junk gives ``default``.

    '3.0' and '2.5' give 3, '2.49999999999' gives 2, '0' and '-1' stay, 'x', ''
    and NULL give the default.  The first decimal decides, so nothing is rounded
    twice.  A number that does not fit fails the job with an error naming it
    (NULL instead when ``strict`` is False).
    """
    text = F.trim(as_col(c))
    sign, whole, tenth = (F.regexp_extract(text, _PLAIN_NUMBER, group) for group in (1, 2, 3))
    size = F.when(whole == "", 0).otherwise(whole.try_cast("long")) + (tenth >= "5").cast("int")
    plain = F.when(sign == "-", -size).otherwise(size)
    number = text.try_cast("double")
    steps = F.floor(F.abs(number) + 0.5)
    # A double tells all numbers of up to 15 digits apart, so only longer texts are read digit by digit.
    value = (
        F.when(F.length(text) <= 15, F.when(number < 0, -steps).otherwise(steps))
        .when(text.rlike("[eE]"), F.round(number, 0).try_cast("long"))
        .otherwise(plain)
    )
    fitting = value.try_cast("int")
    if strict:
        fitting = F.coalesce(fitting, _out_of_range(text, "quantity", "int"))
    return F.when(is_number(c), fitting).otherwise(F.lit(default))


def repair_float_id(c: ColumnLike) -> Column:
    """Integer before the first '.', outer spaces removed; junk gives NULL.

    '12.0' and '12.9' give 12, ' 12.0' gives 12, 'x' and 'n/a' give NULL.
    """
    head = F.trim(F.split_part(as_col(c), F.lit("."), F.lit(1)))
    return F.when(head.rlike(_INTEGER_TEXT), head.try_cast("long"))


def exact_money(c: ColumnLike) -> Column:
    """A double amount as an exact decimal (doubles read via their shortest text)."""
    return as_col(c).cast(AMOUNT_DECIMAL)


def line_revenue(quantity: ColumnLike, price: ColumnLike) -> Column:
    """Quantity times price, rounded half away from zero to cents, exactly.

    A NULL price gives NULL revenue.  Returned as ``decimal(38,2)``.  A double
    has at most 17 digits, so small prices need more decimals than large ones, and
    those from 10^16 up have none.  From 10^26 up the revenue has no place in 38
    digits, and the job fails with an error naming the price.
    """
    units, amount = as_col(quantity).cast("decimal(11,0)"), as_col(price)
    small = F.round(units * F.when(F.abs(amount) < 1e6, amount).cast("decimal(26,20)"), 2).cast(MONEY_DECIMAL)
    size = F.abs(amount)
    large = F.round(units * exact_money(F.when((size >= 1e6) & (size < 1e16), amount)), 2).cast(MONEY_DECIMAL)
    whole = (units * F.when((size >= 1e16) & (size < LARGEST_PRICE), amount).cast("decimal(26,0)")).cast(MONEY_DECIMAL)
    beyond = F.when(size >= LARGEST_PRICE, _out_of_range(amount.cast("string"), "price", MONEY_DECIMAL))
    return F.coalesce(small, large, whole, beyond)


def line_revenue_amount(quantity: ColumnLike, price: ColumnLike) -> Column:
    """:func:`line_revenue` as a double.

    A price in whole cents is multiplied as a number of cents, without decimals,
    as long as a double holds the product exactly.
    """
    units, amount = as_col(quantity), as_col(price)
    cents = F.rint(amount * 100.0)
    product = units * cents
    exact = (F.abs(amount) < 1e12) & (cents / 100.0 == amount) & (F.abs(product) < float(2**53))
    return F.when(exact, product / 100.0 + 0.0).otherwise(line_revenue(units, amount).cast("double"))


def money_sum(c: ColumnLike) -> Column:
    """Exact sum of a money column (NULLs skipped, all-NULL gives NULL)."""
    return F.sum(as_col(c).cast(MONEY_DECIMAL))


def to_double(c: ColumnLike) -> Column:
    return as_col(c).cast("double")


def round_half_up(c: ColumnLike, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(as_col(c), places)


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike, places: int = 2, factor: int = 1) -> Column:
    """factor * numerator / denominator, rounded half away from zero; NULL when the denominator is zero or NULL.

    Meant for counts and cent amounts (at most two decimals).  The quotient is
    taken in whole numbers, so it is exact for any amount that money sums hold.
    """
    whole = "decimal(38,0)"
    top, bottom = ((as_col(c).cast(MONEY_DECIMAL) * F.lit(100)).cast(whole) for c in (numerator, denominator))
    # In steps of half a unit of the last place: the half added rounds away from zero.
    halves = (F.abs(top) * F.lit(2 * factor * 10**places)).cast(whole) + F.abs(bottom)
    unit = F.nullif((F.abs(bottom) * F.lit(2)).cast(whole), F.lit(0).cast(whole))
    units = ((halves - halves % unit) / unit).cast("double") / F.lit(float(10**places))
    return F.when((top < 0) != (bottom < 0), -units).otherwise(units) + F.lit(0.0)


def percentage(part: ColumnLike, whole: ColumnLike, places: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when the whole is zero or NULL."""
    return rounded_ratio(part, whole, places, factor=100)
