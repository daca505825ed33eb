"""Schema discovery, creation times in UTC and score forecasts, on rows made up here."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postlake.plans import forecast as S
from postlake.plans import raw_history as R
from postlake.schemas import TABLES
from postlake.sources import tables

TIMES = [  # local text, community, UTC text, problem
    ("2024-07-01 12:00:00", "paris", "2024-07-01 10:00:00", None),
    ("2024-01-01 00:30:00", "paris", "2023-12-31 23:30:00", None),
    ("2024-03-31 02:30:00", "paris", None, "skipped"),
    ("2024-03-31 03:00:00", "paris", "2024-03-31 01:00:00", None),
    ("2024-10-27 01:59:59", "paris", "2024-10-26 23:59:59", None),
    ("2024-10-27 02:30:00", "paris", "2024-10-27 00:30:00", "repeated"),
    ("2024-10-27 03:00:00", "paris", "2024-10-27 02:00:00", None),
    ("2024-04-07 01:45:00", "lord_howe", "2024-04-06 14:45:00", "repeated"),  # clocks move by half an hour
    ("2024-04-07 01:15:00", "lord_howe", "2024-04-06 14:15:00", None),
    ("2024-07-01 12:00:00", "mars", None, "no_zone"),
    ("2024-07-01 12:00:00", "nowhere", None, "no_zone"),
    ("2024-07-01 12:00:00", "Paris", None, "no_zone"),
    ("2024-07-01", "paris", None, "unreadable"), ("2024-02-30 12:00:00", "mars", None, "unreadable"),
    (" 2024-07-01 12:00:00", "paris", None, "unreadable"), (None, "paris", None, "unreadable"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_creation_times_in_utc(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(i, t, c) for i, (t, c, _, _) in enumerate(TIMES)], "id int, created_utc string, community string")
        watched = spark.createDataFrame(
            [("paris", "Europe/Paris"), ("lord_howe", "Australia/Lord_Howe"), ("mars", "Mars/Base"), ("nowhere", None)],
            "community string, host_tz string")
        got = R.created_in_utc(rows, watched).orderBy("id").collect()
        assert [(r["created_utc"], r["time_problem"]) for r in got] == [(u, p) for _, _, u, p in TIMES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_column_types(spark):
    rows = spark.createDataFrame(
        [("TRUE", "+5", "1", "2024-01-01", "9" * 30, None)] * 19 + [("false", "x", "2.5", "2024-01-01 00:00:00", "-1.5", None)],
        "a string, b string, c string, d string, e string, f string")
    got = {r["column_name"]: tuple(r)[1:] for r in R.column_types(rows).collect()}
    assert got == {"a": ("boolean", 20, 0, 2, 0), "b": ("bigint", 20, 0, 2, 1), "c": ("bigint", 20, 0, 2, 1),
                   "d": ("date", 20, 0, 2, 1), "e": ("double", 20, 0, 2, 0), "f": ("string", 20, 20, 0, 0)}
    assert {r["type"] for r in R.column_types(rows, percent=96).where("column_name IN ('b', 'd')").collect()} == {"string"}
    empty = R.column_types(rows.limit(0)).collect()
    assert sorted(tuple(r) for r in empty) == [(c, "string", 0, 0, 0, 0) for c in "abcdef"]


def test_first_source_fills_days(spark):
    def day(*rows):
        return spark.createDataFrame(rows, "community string, snapshot_date date, title string")

    one, two = date(2024, 1, 1), date(2024, 1, 2)
    got = R.first_source({"a": day(("c", one, "x"), ("c", one, "x")), "b": day(("c", one, "y"), ("c", two, None)),
                          "e": day(("c", two, "z"), ("d", two, "z"))})
    assert sorted((r["community"], r["snapshot_date"].day, r["title"] or "", r["source"]) for r in got.collect()) == [
        ("c", 1, "x", "a"), ("c", 1, "x", "a"), ("c", 2, "", "b"), ("d", 2, "z", "e")]


def test_forecast_beats_the_current_score(spark, sf):
    days = S.score_forecast(spark, sf).cache()
    assert days.where("predicted_score IS NULL OR isnan(predicted_score)").isEmpty()
    after = days.select("post_id", F.date_sub("snapshot_date", 1).alias("snapshot_date"), F.col("score").alias("actual"))
    error = "avg(abs({} - actual) / greatest(1, abs(actual)))"
    late = days.join(after, ["post_id", "snapshot_date"]).where("snapshot_date >= '2024-07-01'")
    forecast, unchanged = late.agg(F.expr(error.format("predicted_score")), F.expr(error.format("score"))).first()
    assert forecast < 0.6 * unchanged


def test_forecast_never_looks_ahead(spark, sf):
    captures = tables.captures(spark, sf)
    known = S.forecast_scores(captures.where("snapshot_date <= '2024-05-10'"))
    whole = S.forecast_scores(captures).where("snapshot_date <= '2024-05-10'").withColumnRenamed("predicted_score", "other")
    both = known.join(whole, ["post_id", "snapshot_date", "community", "score"], "full")
    assert both.where("abs(predicted_score - other) > 1e-6 * abs(other) OR predicted_score IS NULL OR other IS NULL").isEmpty()


def test_forecast_by_hand(spark):
    """Made-up posts: one doubles from the first to the second day, one begins on the second, one has no votes."""
    fields = TABLES["listing_captures"]
    rows = [("p", 1, 8), ("p", 2, 16), ("q", 2, 9), ("z", 2, 0), ("n", 2, -8)]
    captures = spark.createDataFrame([tuple(
        {"post_id": p, "capture_id": d, "community": "c", "snapshot_date": date(2024, 1, d), "listing_rank": 1, "score": s,
         "captured_at": datetime(2024, 1, d)}.get(f.name) for f in fields) for p, d, s in rows * 2], fields)
    got = {(r["post_id"], r["snapshot_date"].day): round(r["predicted_score"], 6) for r in S.forecast_scores(captures).collect()}
    assert got == {("p", 1): 8, ("p", 2): 32, ("q", 2): 18, ("z", 2): 0, ("n", 2): -16}
