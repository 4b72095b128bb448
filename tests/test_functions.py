"""Column expressions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from erpflow.functions.columns import (blank_to_zero, concat_text, decode_labels, first_non_blank, key_prefix,
                                       normalize_id, parse_number, strip_domain, substring_field)
from erpflow.functions.dates import date_is_invalid, repair_dates, strict_date


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_repair_dates_sentinels_and_blanks(spark):
    cases = {"0000-00-00": dt.date(1900, 1, 1), "1606-00-00": dt.date(1900, 1, 1),
             "1210-10-11": dt.date(2021, 10, 11), "2021-02-28": dt.date(2021, 2, 28),
             "2021-02-30": None, "": None, None: None, "2021-1-5": None, " 2021-01-05": None}
    for text, expected in cases.items():
        assert one(spark, repair_dates, text) == expected, text


def test_date_validity_and_strict_dates(spark):
    assert one(spark, date_is_invalid, "2021-13-01") is True
    assert one(spark, date_is_invalid, "0000-00-00") is False
    assert one(spark, date_is_invalid, "") is False
    assert one(spark, date_is_invalid, None) is False
    assert one(spark, strict_date, "1210-10-11") is None
    assert one(spark, strict_date, "2020-05-06") == dt.date(2020, 5, 6)


def test_normalize_id_strips_zeros(spark):
    assert one(spark, normalize_id, "010") == "10"
    assert one(spark, normalize_id, "000") == ""
    assert one(spark, lambda c: normalize_id(c, width=3), "7") == "007"


def test_first_non_blank_returns_null_instead_of_skipping(spark):
    df = spark.createDataFrame([("", "", "c"), ("", "b", "c"), (None, "b", "c")], "a string, b string, c string")
    got = [r[0] for r in df.select(first_non_blank("a", "b", "c")).collect()]
    assert got == ["c", "b", None]


def test_strip_domain_keeps_or_drops_other_logins(spark):
    df = spark.createDataFrame([("CORP\\ann",), ("ann",), ("corp\\bob",), ("WH\\cy",)], "v string")
    keep = [r[0] for r in df.select(strip_domain("v", "CORP\\")).collect()]
    drop = [r[0] for r in df.select(strip_domain("v", "CORP\\", keep_other=False)).collect()]
    assert keep == ["ann", "ann", "corp\\bob", "WH\\cy"]
    assert drop == ["ann", None, None, None]


def test_blank_to_zero_and_plain_numbers(spark):
    assert one(spark, blank_to_zero, "") == Decimal("0")
    assert one(spark, blank_to_zero, " 5.00 ") == Decimal("5")
    assert one(spark, blank_to_zero, "1,200") is None
    assert one(spark, blank_to_zero, "-3") == Decimal("-3")
    assert one(spark, blank_to_zero, None) is None
    assert one(spark, parse_number, "NaN") is None
    assert one(spark, parse_number, "1e3") is None
    assert one(spark, parse_number, " 8.0000") == 8.0
    assert one(spark, parse_number, "") is None


def test_text_helpers(spark):
    assert one(spark, lambda c: key_prefix(c, sep="!"), "01-7!3") == "01-7"
    assert one(spark, lambda c: key_prefix(c, sep="!"), "01-7") is None
    assert one(spark, lambda c: substring_field(c, 14, 17), "x" * 13 + "4000-100-00") == "4000-100-00"
    assert one(spark, lambda c: concat_text(c, F.lit(" "), F.lit(None).cast("string")), "a") == "a "
    assert one(spark, lambda c: decode_labels(c, {"Y": "FRONT COUNTER"}), "Y") == "FRONT COUNTER"
    assert one(spark, lambda c: decode_labels(c, {"Y": "FRONT COUNTER"}), "Q") is None
    assert one(spark, lambda c: decode_labels(c, {"Y": "FRONT COUNTER"}, keep_code=True), "Q") == "Q"


def test_shift_date_and_month_label(spark):
    from erpflow.functions.dates import month_label, shift_date

    row = spark.range(1).select(shift_date("2021-03-31 10:00:00", -1, "month").alias("m"),
                                shift_date("2021-03-01 10:00:00", -30, "day").alias("d"),
                                month_label(F.lit("2021-01-15").cast("date")).alias("label")).first()
    assert str(row.m) == "2021-02-28 10:00:00" and str(row.d) == "2021-01-30 10:00:00"
    assert row.label == "January2021"
