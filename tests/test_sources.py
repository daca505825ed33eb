"""Sinks and sources: CSV round trips, raw-zone landings, publication,
catalog registration and the warehouse load.  Inputs are made up here."""

from __future__ import annotations

import os
import threading
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.plans import pipelines, post_analytics
from postlake.schemas import NARROW_COLUMNS, WIDE_COLUMNS
from postlake.session import FileSystem, work_dir
from postlake.sources import  tables
from postlake.sources.publish import publish, published

# Titles with the characters that break naive CSV handling (made up for the test).
ODD_TITLES = [" a ", "\nb\n\n", 'say "hi", ok', "c\r\nd", "ends with \\", "ΟΔΟΣ İ 🎈", "x,y", "NaN", " "]


def published_names(spark, path):
    folder = published(spark, path)
    return sorted(os.path.basename(p) for p in FileSystem(spark, folder).list_files(folder) if p.endswith(".parquet"))


def test_publish_k_files_replaces_previous(spark):
    path = work_dir(spark, "test_publish") + "/out"
    df = spark.range(100).selectExpr("id", "cast(id as string) as s")
    publish(df, path, "posts", 3)
    names = published_names(spark, path)
    assert names == ["posts-00000.parquet", "posts-00001.parquet", "posts-00002.parquet"]
    assert spark.read.parquet(published(spark, path)).count() == 100
    publish(df.limit(10), path, "posts", 1)
    names = published_names(spark, path)
    assert names == ["posts.parquet"]
    assert spark.read.parquet(published(spark, path)).count() == 10


def test_columns_constants():
    assert len(WIDE_COLUMNS) == 14 and WIDE_COLUMNS[12] == "distinguised"
    assert NARROW_COLUMNS == ["title", "score", "url", "num_comments", "created"]


def test_listings_json_round_trip(spark, sf):
    from postlake.sources.listings import read_listings, write_listings
    from postlake.sources.tables import captures
    src = captures(spark, sf)
    path = work_dir(spark, "test_listings")
    write_listings(src, path)
    back = read_listings(spark, path).select(*src.columns)
    assert sorted(back.collect(), key=str) == sorted(src.collect(), key=str)


def test_fewer_rows_than_files(spark, tmp_path):
    files = publish(spark.range(2), f"{tmp_path}/few", "x", 5)
    assert len(files) == 5 and spark.read.parquet(*files).count() == 2


@pytest.mark.parametrize("step,calls", [("rename", 0), ("rename", 1), ("rename", 2), ("write_text", 0)])
def test_a_stop_at_any_step_leaves_the_earlier_publication(spark, tmp_path, monkeypatch, step, calls):
    path = f"{tmp_path}/t"
    publish(spark.range(3), path, "x")
    done = getattr(FileSystem, step)
    left = [calls]

    def stop(self, *args):
        if not left[0]:
            raise OSError("stopped")
        left[0] -= 1
        done(self, *args)

    with monkeypatch.context() as m:
        m.setattr(FileSystem, step, stop)
        with pytest.raises(OSError):
            publish(spark.range(8), path, "x", 2)
    assert spark.read.parquet(published(spark, path)).count() == 3 and published_names(spark, path) == ["x.parquet"]
    publish(spark.range(8), path, "x", 2)
    assert spark.read.parquet(published(spark, path)).count() == 8


def test_backfill_empties_days_that_are_no_longer_due(spark, sf, tmp_path):
    root = str(tmp_path)
    captures, runs = tables.captures(spark, sf), tables.runs(spark, sf)
    day = captures.agg(F.max("snapshot_date")).first()[0]
    first = day - timedelta(days=3)
    pipelines.backfill(captures, runs, root, first, day)
    before = pipelines.read_landed(spark, root).groupBy("community", "snapshot_date").count().collect()
    dropped = next(r for r in before if r["snapshot_date"] == day)
    failed = (F.col("community") == dropped["community"]) & (F.col("snapshot_date") == day)
    marked = runs.withColumn("status", F.when(failed, "failed").otherwise(F.col("status")))
    for _ in range(2):  # a repetition changes nothing
        pipelines.backfill(captures, marked, root, day, day)
        after = pipelines.read_landed(spark, root).groupBy("community", "snapshot_date").count().collect()
        assert sorted(map(str, after)) == sorted(str(r) for r in before if r != dropped)


def test_post_table_does_not_depend_on_the_order_of_merging(spark, sf, tmp_path):
    captures = tables.captures(spark, sf)
    days = [r[0] for r in captures.select("snapshot_date").distinct().sort("snapshot_date").tail(3)]
    loads = [captures.where(F.col("snapshot_date") == d) for d in days]
    want = sorted(map(str, post_analytics.merge_captures(
        spark, f"{tmp_path}/all", captures.where(F.col("snapshot_date").isin(days))).collect()))
    for k, order in enumerate([(0, 1, 2), (2, 0, 1, 0)]):
        for i in order:
            got = post_analytics.merge_captures(spark, f"{tmp_path}/{k}", loads[i])
        assert sorted(map(str, got.collect())) == want


# Names with characters that folder names escape (made up for the test).
ODD_COMMUNITIES = ["a:b", "ü x", "50%", "a+b", "%41", None]
