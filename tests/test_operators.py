"""Operators on small inputs built here (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlake.operators import captures as C
from postlake.operators import curate as K
from postlake.plans import pipelines as P


def test_drop_incomplete_keeps_blanks_and_is_idempotent(spark):
    rows = [(None, "u", "1"), ("t", None, "1"), (None, None, "1"), (" ", "u", "1"), ("NaN", "u", None),
            ("a", "u", "x"), ("a", "u", "x")]
    df = spark.createDataFrame(rows, "title string, url string, score string")
    once = K.drop_incomplete(df)
    assert sorted(once.collect()) == sorted(df.collect()[3:])
    assert sorted(K.drop_incomplete(once).collect()) == sorted(once.collect())


@pytest.mark.parametrize("scores,expected", [
    (["-5", "0", "15"], [0.0, 0.25, 1.0]),
    (["7", "7"], [None, None]),
    (["3"], [None]),
    (["0", "abc", "10"], [0.0, None, 1.0]),
    (["-2147483648", "2147483647"], [0.0, 1.0]),
])
def test_normalize(spark, scores, expected):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "i int, score string")
    row = K.score_bounds(df).first()
    lo, hi = row["score_min"], row["score_max"]
    got = [r["score_normalized"] for r in K.normalize_with(df, lo, hi).orderBy("i").collect()]
    assert got == expected


def test_normalize_after_dropping_incomplete(spark):
    df = spark.createDataFrame([("a", "u", "0"), ("b", "u", "10"), ("c", None, "1000")],
                               "title string, url string, score string")
    complete = K.drop_incomplete(df)
    lo, hi = P.checked_bounds(complete)
    assert sorted(r[0] for r in K.normalize_with(complete, lo, hi).select("score_normalized").collect()) == [0.0, 1.0]


def test_top_n_by_rank_not_score(spark):
    rows = [(1, r, f"p{r}", 100 - r) for r in range(1, 4)] + [(2, r, f"q{r}", r) for r in range(1, 61)]
    rows.append((2, 5, "q5", 5))  # a re-uploaded copy
    df = spark.createDataFrame(rows, "capture_id long, listing_rank int, post_id string, score long")
    out = C.top_n(df, 50)
    counts = {r[0]: r[1] for r in out.groupBy("capture_id").count().collect()}
    assert counts == {1: 3, 2: 50}
    assert out.where("capture_id = 2").agg(F.max("listing_rank")).first()[0] == 50


def test_skipped_snapshots_follow_the_newest_landing(spark):
    import datetime as dt
    from postlake.plans.pipelines import skipped_current_snapshots
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 2, 1)
    rows = [("c", "d1", t1, "a", "u", "5"), ("c", "d1", t2, "a", "u", "abc"),   # newest landing has no score
            ("c", "d2", t1, "a", "u", "x"), ("c", "d2", t2, "a", "u", "7"),     # newest landing is fine
            ("c", "d3", t1, None, "u", "abc")]                                  # nothing complete
    df = spark.createDataFrame(rows, "community string, snapshot_date string, landed_at timestamp_ntz, "
                                     "title string, url string, score string")
    got = [tuple(r) for r in skipped_current_snapshots(df, ["community", "snapshot_date"]).collect()]
    assert got == [("c", "d1")]


def test_results_do_not_depend_on_partition_count(spark, sf):
    from postlake.plans import capture_reports as CR
    from postlake.plans import community_analytics as CA
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, CR.listing_top_n(spark, sf).collect())),
                            sorted(map(tuple, CA.author_posting_sessions(spark, sf).collect())),
                            sorted(map(tuple, CA.exact_score_quantiles(spark, sf).collect()))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
