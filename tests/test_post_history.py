"""Delivered pages, the post dimension, erasure and subtotals, on rows made up here."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postlake.operators import captures as C
from postlake.plans import post_history as H
from postlake.schemas import CAPTURE_RUNS, LISTING_CAPTURES, LISTING_RESPONSES
from postlake.session import work_dir
from postlake.sources import commits
from postlake.sources.pages import scan_pages, unreadable

DAY, START = date(2024, 3, 1), datetime(2024, 3, 1, 6)


def post(i, capture, hour, **values):
    """A captured row made up for the test."""
    row = {"post_id": f"p{i}", "capture_id": capture, "community": "c", "snapshot_date": DAY + timedelta(hours=hour),
           "listing_rank": i + 1, "title": f"Title\n{i} é", "score": 10 * i, "url": f"https://example.org/{i}",
           "author": {"name": f"a{i % 3}"}, "num_comments": i, "created_utc": 1.7e9 + i, "link_flair_text": None,
           "upvote_ratio": 0.5, "is_self": False, "total_awards_received": 0, "over_18": False, "distinguished": None,
           "subreddit_subscribers": 100, "captured_at": START + timedelta(hours=hour)}
    return {**row, **values}


def captured(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_CAPTURES) for r in rows], LISTING_CAPTURES)


def page_body(rows, **more):
    fields = [f.name for f in LISTING_CAPTURES if f.name not in (
        "post_id", "capture_id", "community", "snapshot_date", "listing_rank", "captured_at")]
    children = [{"kind": "post", "data": {"id": r["post_id"], "media": [1], **{f: r[f] for f in fields}}} for r in rows]
    return json.dumps({"after": None, "children": [{"kind": "notice", "data": {"id": "ad"}}, *children], **more})


def as_set(df):
    return sorted(map(str, df.collect()))


def test_pages_give_the_rows_that_captures_give(spark):
    rows = [post(i, 7, 0) for i in range(30)]
    late = START + timedelta(minutes=5)
    pages = [(7, 1, START, "c", DAY, page_body([{**r, "score": -1} for r in rows[:20]])),
             (7, 1, late, "c", DAY, page_body(rows[:20])), (7, 1, late, "c", DAY, page_body(rows[:20])),
             (7, 1, late + timedelta(1), "c", DAY, page_body(rows[:20])[:500]),  # cut off
             (7, 2, late, "c", DAY, page_body(rows[20:])),
             (7, 3, late, "c", DAY, "<html>busy</html>"), (7, 3, START, "c", DAY, None), (8, 1, late, "c", DAY, '{"error": 500}'),
             (9, 1, late, "c", DAY, '{"children": []}')]
    responses = spark.createDataFrame(pages, LISTING_RESPONSES)
    want = captured(spark, [{**r, "captured_at": late} for r in rows])
    assert as_set(scan_pages(responses)) == as_set(want)
    assert sorted(r["problem"] for r in unreadable(responses).collect()) == ["no body", "no listing", "not JSON", "not JSON"]
    runs = spark.createDataFrame([(7, "c", DAY, 1, "hot", 50, START, START, "succeeded", 30, None, "UTC")], CAPTURE_RUNS)
    assert as_set(C.daily_listing(scan_pages(responses), runs, 25)) == as_set(C.daily_listing(want, runs, 25))
    assert scan_pages(spark.createDataFrame([], LISTING_RESPONSES)).count() == 0


def test_versions_do_not_depend_on_the_order_of_loading(spark):
    rng = random.Random(2)
    rows = [post(i, hour, hour, title=rng.choice(["x", "X", None]), author=rng.choice([None, {"name": "n"}, {"name": None}]))
            for hour in range(12) for i in range(6) if rng.random() < 0.8]
    want = as_set(H.dimension(H.post_versions(captured(spark, rows))))
    for seed in (1, 2):
        loads = [rows[k::3] for k in range(3)]
        random.Random(seed).shuffle(loads)
        root = f"{work_dir(spark, 'versions')}/t"
        for load in [*loads, loads[0], []]:
            stored = H.load_post_versions(spark, root, captured(spark, load))
        assert as_set(H.dimension(stored)) == want


def test_a_late_capture_splits_a_past_version(spark):
    root = f"{work_dir(spark, 'versions')}/t"
    H.load_post_versions(spark, root, captured(spark, [post(0, h, h) for h in (1, 3, 5)]))
    stored = H.load_post_versions(spark, root, captured(spark, [post(0, 2, 2, link_flair_text="new")]))
    got = [(r["version"], r["link_flair_text"], r["valid_from"].hour - 6, r["is_current"]) for r in H.dimension(stored).sort("version").collect()]
    assert got == [(1, None, 1, False), (2, "new", 2, False), (3, None, 3, True)]


def test_only_touched_buckets_are_rewritten(spark):
    root = f"{work_dir(spark, 'versions')}/t"
    H.load_post_versions(spark, root, captured(spark, [post(i, 1, 1) for i in range(200)]))
    _, before = commits.latest_record(spark, root)
    H.load_post_versions(spark, root, captured(spark, [post(0, 2, 2)]))
    _, after = commits.latest_record(spark, root)
    assert sum(before[k] != after[k] for k in after) == 1


@pytest.mark.parametrize("step", ["write_text", "rename"])
def test_a_stopped_merge_leaves_the_table_as_it_was(spark, monkeypatch, step):
    root = f"{work_dir(spark, 'versions')}/t"
    before = as_set(H.load_post_versions(spark, root, captured(spark, [post(i, 1, 1) for i in range(20)])))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(commits.FileSystem, step, stop)
        with pytest.raises(OSError):
            H.load_post_versions(spark, root, captured(spark, [post(0, 2, 2, title="other")]))
    schema = H.post_versions(captured(spark, [])).schema
    parts = [k for k in commits.latest_record(spark, root)[1] if k != "buckets"]
    assert as_set(commits.read_table(spark, root, schema, parts)) == before


def test_no_file_holds_an_erased_name(spark):
    gone, kept = {"name": "gone"}, {"name": "stays"}
    rows = [post(0, 1, 1, author=gone), post(1, 1, 30, author=gone), post(0, 2, 50, author=None),  # deleted account
            post(2, 3, 1, author=kept), post(2, 4, 60, author=None), post(3, 5, 60, author=kept),  # only a post was deleted
            post(4, 6, 1, author={"name": None}), post(4, 6, 1, author={"name": None})]
    path = f"{work_dir(spark, 'erasure')}/history"
    H.store_history(captured(spark, rows), path)
    H.erase_accounts(spark, path)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    assert files.where(F.hex("content").contains(b"gone".hex().upper())).count() == 0
    assert files.where(F.hex("content").contains(b"stays".hex().upper())).count() > 0
    want = [{**r, "author": None if r["author"] == gone else r["author"]} for r in rows]
    assert as_set(spark.read.schema(LISTING_CAPTURES).parquet(path).select(*LISTING_CAPTURES.names)) == as_set(captured(spark, want))


@pytest.mark.parametrize("few", [0, 10])
def test_days_stay_whole_for_few_and_many_deleted_accounts(spark, monkeypatch, few):
    monkeypatch.setattr(H, "FEW_NAMES", few)
    rows = [post(n, day, 24 * day, author={"name": f"n{n}"}) for day in range(3) for n in range(4)] + [post(1, 9, 90, author=None)]
    path = f"{work_dir(spark, 'erasure')}/history"
    H.store_history(captured(spark, rows), path)
    H.erase_accounts(spark, path)
    got = spark.read.schema(LISTING_CAPTURES).parquet(path).select(*LISTING_CAPTURES.names)
    want = [{**r, "author": None if r["author"] == {"name": "n1"} else r["author"]} for r in rows]
    assert as_set(got) == as_set(captured(spark, want))


def test_subtotals_add_up(spark, sf):
    rows = H.engagement_subtotals(spark, sf).collect()
    for column in ("posts", "total_score", "total_comments"):
        assert len({sum(r[column] for r in rows if r["level"] == level) for level in H.LEVELS}) == 1
    assert sum(r["level"] == "total" for r in rows) == 1
    assert sum(r["level"] == "language" and r["language"] is None for r in rows) == 1
