"""Column functions on small inputs built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlake import functions as PF


def _one(spark, expr, rows, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_lenient_int(spark):
    rows = [(" 12 ",), ("+5",), ("3.7",), ("-3.7",), ("7.",), ("",), ("abc",), ("1e3",), ("1_000",),
            ("0x10",), (".5",), ("2147483648",), ("NaN",), (None,), ("12\n",), ("-2147483648",)]
    got = _one(spark, PF.lenient_int("v"), rows)
    assert got == [12, 5, 3, -3, 7, None, None, None, None, None, None, None, None, None, 12, -2147483648]
    assert _one(spark, PF.lenient_int("v", 64), [("2147483648",)]) == [2147483648]


def test_author_name(spark):
    rows = [(None,), ({"name": None},), ({"name": "ann"},)]
    got = _one(spark, PF.author_name("a"), rows, "a struct<name:string>")
    assert got == ["Deleted", "Deleted", "ann"]


def test_epoch_to_timestamp_is_zone_independent(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            utc = _one(spark, PF.epoch_to_timestamp("e"), [(1720000000.9,)], "e double")
            paris = _one(spark, PF.epoch_to_timestamp("e", "Europe/Paris"), [(1720000000.0,)], "e double")
            assert utc == [dt.datetime(2024, 7, 3, 9, 46, 40)]
            assert paris == [dt.datetime(2024, 7, 3, 11, 46, 40)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_title_length_counts_code_points(spark):
    assert _one(spark, PF.title_length("v"), [("a\U0001F388 ",), ("\nab\n",), (None,)]) == [3, 4, None]


def test_lower_is_full_case_mapping(spark):
    got = _one(spark, PF.lower_text("v"), [("İ",), ("ΟΔΟΣ",), ("ΣΑΣ ΕΣ",)])
    assert got == ["i̇", "οδος", "σας ες"]


def test_normalize_title(spark):
    got = _one(spark, PF.normalize_title("v"), [("  Hello \n\n  World　",), ("\t",)])
    assert got == ["hello world", ""]


def test_text_parsers(spark):
    assert _one(spark, PF.text_bool("v"), [(" TRUE ",), ("False",), ("yes",), (None,)]) == [True, False, None, None]
    ts = _one(spark, PF.text_timestamp("v"), [("2024-02-29 10:00:00",), ("2024-02-30 10:00:00",),
                                              ("2024-01-01T10:00:00",)])
    assert ts == [dt.datetime(2024, 2, 29, 10), None, None]
    assert _one(spark, PF.decimal_double("v"), [("0.82",), ("NaN",), ("inf",), (" 1 ",)]) == [0.82, None, None, 1.0]


def test_tokens(spark):
    got = _one(spark, PF.word_tokens("v"), [("Héllo, WORLD 12! a_b",)])
    assert got == [["héllo", "world", "12", "a", "b"]]
    assert _one(spark, F.size(PF.term_tokens("v")), [("x-y z",)]) == [3]
