"""Streaming jobs on capture files made up for the tests: copies across
micro-batches, a late older capture and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from postlake.schemas import LISTING_CAPTURES
from postlake.session import work_dir
from postlake.streaming import captures as SC


def _row(post, cap, rank, score, at, day):
    # Made-up capture rows: ids, titles and authors are invented for the test.
    return (post, cap, "demo", day, rank, f"title {post}", score, f"https://x.example/{post}",
            {"name": "ann"}, 1, 1.7e9, None, 0.5, True, 0, False, None, 100, at)


def _write(spark, rows, path):
    spark.createDataFrame(rows, LISTING_CAPTURES).write.mode("append").parquet(path)


def test_ingest_dedups_across_batches_and_restarts(spark):
    ws = work_dir(spark, "test_stream_ingest")
    t1, t2 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 3, 10)
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    _write(spark, [_row("a", 1, 1, 5, t1, d1), _row("b", 1, 2, 3, t1, d1)], f"{ws}/in")
    SC.ingest_captures(spark, f"{ws}/in", f"{ws}/bronze", f"{ws}/ck")
    _write(spark, [_row("a", 1, 1, 5, t1, d1), _row("a", 2, 1, 9, t2, d2)], f"{ws}/in")
    out = SC.ingest_captures(spark, f"{ws}/in", f"{ws}/bronze", f"{ws}/ck")
    again = SC.ingest_captures(spark, f"{ws}/in", f"{ws}/bronze", f"{ws}/ck")
    keys = sorted((r.capture_id, r.listing_rank) for r in out.collect())
    assert keys == [(1, 1), (1, 2), (2, 1)]
    assert again.count() == 3


def test_post_state_ignores_late_older_capture(spark):
    ws = work_dir(spark, "test_stream_state")
    new, old = dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 1, 1, 9)
    _write(spark, [_row("a", 7, 2, 50, new, dt.date(2024, 1, 5))], f"{ws}/in")
    SC.post_latest_state_stream(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck")
    _write(spark, [_row("a", 3, 1, 10, old, dt.date(2024, 1, 1))], f"{ws}/in")
    state = SC.post_latest_state_stream(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck").collect()
    assert len(state) == 1
    row = state[0]
    assert row.score == 50 and row.last_captured_at == new
    assert row.first_captured_at == old and row.times_seen == 2


def test_hourly_counts_collapse_copies(spark):
    ws = work_dir(spark, "test_stream_hourly")
    t = dt.datetime(2024, 1, 2, 10, 15)
    day = dt.date(2024, 1, 2)
    _write(spark, [_row("a", 1, 1, 5, t, day), _row("a", 1, 1, 5, t, day), _row("b", 1, 2, 8, t, day)],
           f"{ws}/in")
    out = SC.hourly_capture_counts(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck").collect()
    assert [(r.window_start, r.rows, r.captures, r.posts, r.max_score) for r in out] == [
        (dt.datetime(2024, 1, 2, 10), 2, 1, 2, 8)]


def _landing(spark, day, titles_scores):
    from postlake.schemas import WIDE_COLUMNS
    # Made-up raw records of an invented community; fields other than
    # title, score and url are left empty.
    rows = []
    for title, score in titles_scores:
        rec = {c: None for c in WIDE_COLUMNS}
        rec.update(title=title, score=score, url=f"https://x.example/{title}")
        rows.append(("demo", day, *[rec[c] for c in WIDE_COLUMNS]))
    schema = "community string, snapshot_date string, " + ", ".join(f"{c} string" for c in WIDE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_compacted_log_serves_the_same_rows(spark):
    from postlake.streaming.common import compact_log, latest_versions
    ws = work_dir(spark, "test_compact")
    t1, t2, t3 = (dt.datetime(2024, 1, d, 9) for d in (1, 2, 3))
    _write(spark, [_row("a", 1, 1, 5, t1, t1.date()), _row("b", 1, 2, 3, t1, t1.date())], f"{ws}/in")
    SC.post_latest_state_stream(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck")
    _write(spark, [_row("a", 2, 1, 9, t2, t2.date())], f"{ws}/in")
    before = sorted(SC.post_latest_state_stream(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck").collect())
    assert compact_log(spark, f"{ws}/out", ["post_id"], SC.POST_STATE) >= 1
    assert sorted(latest_versions(spark, f"{ws}/out", ["post_id"], SC.POST_STATE).collect()) == before
    _write(spark, [_row("b", 3, 4, 1, t3, t3.date())], f"{ws}/in")
    after = {r.post_id: r for r in SC.post_latest_state_stream(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck").collect()}
    assert after["a"].score == 9 and after["b"].score == 1 and after["b"].times_seen == 2


def test_late_files_are_counted(spark):
    ws = work_dir(spark, "test_stream_late")
    counts = []
    for day in (5, 6, 3):  # the last file is two days late
        t = dt.datetime(2024, 1, day, 10, 15)
        _write(spark, [_row("a", day, 1, 5, t, t.date())], f"{ws}/in")
        counts.append(len(SC.hourly_capture_counts(spark, f"{ws}/in", f"{ws}/out", f"{ws}/ck").collect()))
    assert counts == [1, 2, 3]
