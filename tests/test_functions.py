import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import (
    coerce_quantity,
    lenient_amount,
    line_revenue,
    line_revenue_amount,
    parse_order_date,
    parse_registration_date,
    percentage,
    repair_float_id,
    status_label,
    strict_long,
    swap_name_tokens,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_quantities_round_half_away_and_default_to_one(spark):
    values = ["3.0", "3", "2.5", "-2.5", "0", "-1", "x", "1.0 ", "", None, "12,5"]
    got = [r[0] for r in one_column(spark, values).select(coerce_quantity("s")).collect()]
    assert got == [3, 3, 3, -3, 0, -1, 1, 1, 1, 1, 1]


def test_store_ids_truncate_before_the_dot(spark):
    values = ["12.0", "12", "12.9", " 12.0", "x", "n/a", "", None, "1.9"]
    got = [r[0] for r in one_column(spark, values).select(repair_float_id("s")).collect()]
    assert got == [12, 12, 12, 12, None, None, None, None, 1]


def test_amounts_read_decimal_text_only(spark):
    values = ["34.17", "34", "34,17", "34.17 ", "N/A", "", None]
    got = [r[0] for r in one_column(spark, values).select(lenient_amount("s")).collect()]
    assert got == [34.17, 34.0, None, 34.17, None, None, None]


def test_revenue_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(3, 0.335), (1, 1.005), (-1, 2.5), (2, None)], "q int, p double")
    got = [r[0] for r in df.select(line_revenue("q", "p").cast("double")).collect()]
    assert got == [1.01, 1.01, -2.5, None]


def test_revenue_amounts_equal_the_exact_revenue(spark):
    prices = [0.335, 1.005, 19.99, -0.07, 0.0, 1e-7, 999999.99, 90071992547409.93, 1e15, None]
    df = spark.createDataFrame([(q, p) for q in (-1, 0, 3, 2**31 - 1) for p in prices], "q int, p double")
    for amount, exact in df.select(line_revenue_amount("q", "p"), line_revenue("q", "p").cast("double")).collect():
        assert repr(amount) == repr(exact)


def test_quantities_round_alike_in_short_and_long_text(spark):
    values = ["2.4999999999999", "2.49999999999999999", "-0.5", "-0.50000000000000000", "2.5e0", "0.49999999999999"]
    got = [r[0] for r in one_column(spark, values).select(coerce_quantity("s")).collect()]
    assert got == [2, 2, -1, -1, 3, 0]


def test_swapped_names_keep_two_tokens(spark):
    values = ["Lee Kim", "A B C", "", None, "Solo", " Lee Kim", "Åsa Öberg"]
    got = [r[0] for r in one_column(spark, values).select(swap_name_tokens("s")).collect()]
    assert got == ["Kim Lee", "B A", "", None, "Solo", "Lee", "Öberg Åsa"]


def test_order_dates_by_shape(spark):
    values = ["31/12/2024", "2024-12-31", "2024-02-30", "2024-1-5", "05.01.2024", "yesterday", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_order_date("s")).collect()]
    d = datetime.date
    assert got == [d(2024, 12, 31), d(2024, 12, 31), None, None, None, None, None, None]


def test_impossible_slashed_order_date_fails(spark):
    with pytest.raises(Exception, match="impossible order date"):
        one_column(spark, ["30/02/2024"]).select(parse_order_date("s")).collect()


def test_impossible_slashed_order_date_is_null_when_lenient(spark):
    got = one_column(spark, ["30/02/2024"]).select(parse_order_date("s", strict=False)).collect()
    assert got[0][0] is None


def test_registration_dates_allow_one_trailing_space(spark):
    values = ["2019-05-11", "22.03.2016", "22.03.2016 ", "22.03.2016  ", "2019-02-30", "unknown", None]
    got = [r[0] for r in one_column(spark, values).select(parse_registration_date("s")).collect()]
    d = datetime.date
    assert got == [d(2019, 5, 11), d(2016, 3, 22), d(2016, 3, 22), None, None, None, None]


def test_impossible_dotted_registration_date_fails(spark):
    with pytest.raises(Exception, match="impossible registration date"):
        one_column(spark, ["31.02.2024"]).select(parse_registration_date("s")).collect()


def test_strict_keys_fail_on_junk(spark):
    ok = [r[0] for r in one_column(spark, ["7", "07", " 12 ", None]).select(strict_long("s")).collect()]
    assert ok == [7, 7, 12, None]
    with pytest.raises(Exception, match="non-integer"):
        one_column(spark, ["abc"]).select(strict_long("s")).collect()
    with pytest.raises(Exception, match="non-integer"):
        one_column(spark, ["12.0"]).select(strict_long("s")).collect()


def test_status_labels(spark):
    got = [r[0] for r in one_column(spark, ["on-hold", "completed", None]).select(status_label(F.col("s"))).collect()]
    assert got == ["On-hold", "Completed", None]


def test_percentage_rounds_the_exact_quotient(spark):
    from ledgerlake.functions.numbers import percentage

    rows = [
        (1, 3, 33.33),
        (1, 8, 12.5),
        (-1, 8, -12.5),
        (0, 5, 0.0),
        (3, 0, None),
        (8303, 67258, 12.34),  # exactly 12.3449998..., just below the half
        (20003, 60006, 33.33),  # exactly 33.3349998...
        (1, 200, 0.5),
        (1, 400, 0.25),
        (1, 80000, 0.0),  # 0.00125 rounds down
        (1, 40000, 0.0),  # 0.0025 rounds down
        (1, 20000, 0.01),  # 0.005 rounds half away from zero
    ]
    df = spark.createDataFrame([(p, w) for p, w, _ in rows], "p long, w long")
    got = [r[0] for r in df.select(percentage("p", "w")).collect()]
    assert got == [want for _, _, want in rows]


def test_rounded_ratio_of_money_and_counts(spark):
    from ledgerlake.functions.numbers import rounded_ratio

    rows = [("123.45", 2, 61.73), ("-123.45", 2, -61.73), ("10.00", 3, 3.33), ("0.01", 0, None), (None, 4, None)]
    df = spark.createDataFrame([(m, n) for m, n, _ in rows], "m string, n long").select(
        F.col("m").cast("decimal(38,2)").alias("m"), "n"
    )
    got = [r[0] for r in df.select(rounded_ratio("m", "n")).collect()]
    assert got == [want for _, _, want in rows]


def test_quantities_are_rounded_once_from_the_full_text(spark):
    values = ["2.49999999999", "2.4999999999999999999999", "+07.5", ".5", "-0.4", "5.", "2e3", "2147483647", "."]
    got = [r[0] for r in one_column(spark, values).select(coerce_quantity("s")).collect()]
    assert got == [2, 2, 8, 1, 0, 5, 2000, 2147483647, 1]


@pytest.mark.parametrize("text", ["3000000000", "-99999999999999999999999", "1e300", "2147483647.5"])
def test_quantities_that_do_not_fit_are_named(spark, text):
    with pytest.raises(Exception, match="quantity does not fit: '" + text):
        one_column(spark, [text]).select(coerce_quantity("s")).collect()


def test_large_and_small_amounts(spark):
    values = ["100000000000000", "123456789012345.67", "0.00499999999999"]
    got = one_column(spark, values).select(lenient_amount("s").alias("p"), line_revenue(F.lit(1), lenient_amount("s")).cast("string")).collect()
    assert [r[0] for r in got] == [1e14, 123456789012345.67, 0.00499999999999]
    assert [r[1] for r in got] == ["100000000000000.00", "123456789012345.67", "0.00"]
    with pytest.raises(Exception, match="amount does not fit: '1e999'"):
        one_column(spark, ["1e999"]).select(lenient_amount("s")).collect()


def test_revenue_of_very_large_prices(spark):
    values = ["9999999999999998", "1e16", "-12345678901234567000", "9e25"]
    got = one_column(spark, values).select(line_revenue(F.lit(3), lenient_amount("s")).cast("string")).collect()
    assert [r[0] for r in got] == ["29999999999999994.00", "30000000000000000.00", "-37037036703703701000.00", "270000000000000000000000000.00"]
    with pytest.raises(Exception, match="price does not fit"):
        one_column(spark, ["1e26"]).select(line_revenue(F.lit(1), lenient_amount("s"))).collect()


def test_percentages_of_very_large_wholes(spark):
    df = spark.createDataFrame([("12345678901234567890123.45", "24691357802469135780246.90")], "p string, w string")
    ratio = percentage(F.col("p").cast("decimal(38,2)"), F.col("w").cast("decimal(38,2)"))
    assert df.select(ratio).first()[0] == 50.0
