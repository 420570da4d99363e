"""Cleaning rules on small hand-built rows, including the cases that must fail a load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.dates import age_band, age_in_years, bound_date, parse_compact_date, parse_iso_date
from tessera.functions.measures import repair_amount, repair_price, strict_int
from tessera.functions.text import blank_to_default, decode_codes, decode_country, remove_chars, strip_prefix


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_names_trimmed_and_blank_defaults(spark):
    assert one_column(spark, [" Ann ", "", "  ", None, "\t"], blank_to_default) == ["Ann", "n/a", "n/a", "n/a", "\t"]


def test_code_decoding(spark):
    marital = one_column(spark, [" s ", "M", "Single", None], lambda c: decode_codes(c, codes.MARITAL_STATUS))
    assert marital == ["Single", "Married", "n/a", "n/a"]
    crm = one_column(spark, ["f", "M ", "Female", None], lambda c: decode_codes(c, codes.CRM_GENDER))
    assert crm == ["Female", "Male", "n/a", "n/a"]
    erp = one_column(spark, [" female", "F", "MALE", "", None], lambda c: decode_codes(c, codes.ERP_GENDER))
    assert erp == ["Female", "Female", "Male", "n/a", "n/a"]
    line = one_column(spark, ["R ", "s", "X", None], lambda c: decode_codes(c, codes.PRODUCT_LINE))
    assert line == ["Road", "Other sales", "n/a", "n/a"]


def test_country_rules(spark):
    got = one_column(spark, [" DE ", "US", "USA", "de", "Germany", " ", None], lambda c: decode_country(c, codes.COUNTRY))
    assert got == ["GERMANY", "United States", "United States", "de", "Germany", "n/a", "n/a"]


def test_id_prefix_and_dashes(spark):
    assert one_column(spark, ["NASK1", "NAXK1", "nasK1", "K1", "NA"], lambda c: strip_prefix(c, "NA", 3)) == [
        "K1", "K1", "nasK1", "K1", ""]
    assert one_column(spark, ["A-B-1"], lambda c: remove_chars(c, "-")) == ["AB1"]


def test_compact_dates(spark):
    got = one_column(spark, ["20200229", "0", "00000000", "5489", "123456789", None], parse_compact_date)
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]


@pytest.mark.parametrize("bad", ["20200230", "abcdefgh", ""])
def test_bad_compact_date_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        one_column(spark, [bad], parse_compact_date)


def test_iso_dates_strict_and_lenient(spark):
    assert one_column(spark, [" 2024-02-29 ", None], parse_iso_date) == [dt.date(2024, 2, 29), None]
    assert one_column(spark, ["2024-13-45", "2024-1-5"], lambda c: parse_iso_date(c, lenient=True)) == [None, None]
    with pytest.raises(Exception):
        one_column(spark, ["2024-13-45"], parse_iso_date)


def test_birth_date_bounds(spark):
    as_of = dt.datetime(2025, 1, 1)
    days = ["1923-12-31", "1924-01-01", "2025-01-01", "2025-01-02"]
    got = one_column(spark, days, lambda c: bound_date(c.cast("date"), "1924-01-01", as_of))
    assert got == [None, dt.date(1924, 1, 1), dt.date(2025, 1, 1), None]


def test_integer_text(spark):
    assert one_column(spark, [" 12 ", None], lambda c: strict_int(c)) == [12, None]
    for bad in ["1.5", "", "1,200"]:
        with pytest.raises(Exception):
            one_column(spark, [bad], lambda c: strict_int(c))


MEASURE_CASES = [
    # raw amount, quantity, raw price -> amount, price
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((None, 2, None), (None, None)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((20, None, 10), (20, 10)),
]


def test_measure_repairs_read_raw_values(spark):
    df = spark.createDataFrame([c for c, _ in MEASURE_CASES], "s bigint, q int, p bigint")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(repair_amount(s, q, p), repair_price(s, q, p)).collect()]
    assert got == [e for _, e in MEASURE_CASES]


def test_age_bands(spark):
    rows = [("2000-06-15", "2025-06-14"), ("2000-06-15", "2025-06-15"), ("1950-01-01", "2025-01-01"), (None, "2025-01-01")]
    df = spark.createDataFrame(rows, "b string, d string").select(F.col("b").cast("date"), F.col("d").cast("date"))
    got = [r[0] for r in df.select(age_band(age_in_years("b", "d"))).collect()]
    assert got == ["<25", "25-34", "65+", "unknown"]
