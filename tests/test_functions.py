"""Column functions on small made-up rows, including the odd shapes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scarcity.functions import (
    DURATION_FORMATS,
    ISO_THEN_COMPACT,
    classify_package,
    classify_route,
    days_active,
    is_blank,
    is_malformed_date,
    join_list,
    parse_date,
    rounded_mean,
    rounded_ratio,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_compact_dates_need_eight_digits_and_a_real_date(spark):
    df = one_col(spark, ["20240101", "20240230", "2023011", "20230115.0", "", "unknown", None, " 20240101"])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [dt.date(2024, 1, 1)] + [None] * 7


def test_formats_are_tried_per_row_in_order(spark):
    df = one_col(spark, ["2024-1-5", "01/21/2024", "1/2/2024", "20240105", "2024-001-05", "2024/01/05"])
    got = [r[0] for r in df.select(parse_date("v", DURATION_FORMATS)).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 21), dt.date(2024, 1, 2), dt.date(2024, 1, 5), None, None]
    iso = [r[0] for r in df.select(parse_date("v", ISO_THEN_COMPACT)).collect()]
    assert iso == [dt.date(2024, 1, 5), None, None, dt.date(2024, 1, 5), None, None]


def test_days_active_can_be_negative(spark):
    df = one_col(spark, ["20240201", "20240131"])
    got = [r[0] for r in df.select(days_active("v", dt.date(2024, 1, 31))).collect()]
    assert got == [-1, 0]


def test_malformed_date_checks_shape_only(spark):
    df = one_col(spark, ["20240230", "2024-01-11", "20230115.0", "", None, "２０２４０１０１", "20240101\n"])
    got = [r[0] for r in df.select(is_malformed_date("v")).collect()]
    assert got == [False, True, True, False, False, True, True]


def test_blank_means_null_or_only_spaces(spark):
    df = one_col(spark, [None, "", "   ", "\t", " a ", "\n"])
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, False, False, False]


def test_join_list(spark):
    df = one_col(spark, [["A", "B"], [], None, [""], ["A", None, "B"]], "array<string>")
    assert [r[0] for r in df.select(join_list("v")).collect()] == ["A;B", None, None, None, "A;B"]


def test_package_rules_take_the_first_hit(spark):
    df = one_col(spark, ["10 VIAL in 1 CARTON", "1 KIT", "3 BLISTER PACK in 1 CARTON", "1 POUCH", "Bottle"])
    got = [r[0] for r in df.select(classify_package("v")).collect()]
    assert got == ["Vial", "Kit", "Blister Pack", "Other/Unknown", "Bottle"]


def test_route_rules_catch_iv_inside_words(spark):
    df = one_col(spark, ["CONJUNCTIVAL", "oral", "RESPIRATORY (INHALATION)", "INJECTION", "NASAL", "TOPICAL;ORAL"])
    got = [r[0] for r in df.select(classify_route("v")).collect()]
    assert got == ["Intravenous", "Oral", "Inhalation", "Injection", "Other", "Oral"]


@pytest.mark.parametrize(
    "num, den, scale, want",
    [(5, 2, 0, 3.0), (-5, 2, 0, -3.0), (1, 3, 2, 0.33), (2, 3, 2, 0.67), (1, 8, 2, 0.13),
     (-1, 8, 2, -0.13), (1, 3, 0, 0.0), (-1, 3, 0, 0.0), (7, 0, 2, None), (200, 3, 1, 66.7),
     (9_999_999_999_999 * 100, 10_000_000_000_000, 2, 100.0), (3_333_349_999_999 * 100, 10_000_000_000_000, 2, 33.33)],
)
def test_rounding_is_exact_half_away_from_zero(spark, num, den, scale, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    (got,) = df.select(rounded_ratio(F.col("n"), F.col("d"), scale)).first()
    assert got == want
    if want == 0.0:
        assert str(got) == "0.0"


def test_rounded_mean_of_exact_half(spark):
    df = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert df.agg(rounded_mean(F.col("v"))).first()[0] == 3.0
    assert spark.createDataFrame([(None,)], "v int").agg(rounded_mean(F.col("v"))).first()[0] is None
