"""Operators over captured listings (``listing_captures``) and extraction runs.

Copies: rows equal in (capture_id, listing_rank) are re-uploads of one record.
Latest appearance: the row with the greatest captured_at, then capture_id,
then the smallest listing_rank.  "Latest" is computed with ``max_by`` over a
struct key in a hash aggregate, which combines partially on the map side, so
a post (or community) holding a large share of the rows costs no more than
any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake import functions as PF
from postlake.schemas import WIDE_COLUMNS

SUCCEEDED = "succeeded"


def dedup_captures(captures: DataFrame) -> DataFrame:
    """One row per captured position (capture_id, listing_rank).

    The rows are hash-partitioned by capture_id once; that partitioning
    satisfies the deduplication and every later per-capture window or
    aggregate, so they add no further shuffle.  A capture holds at most a
    few hundred rows, so no partition can be skewed by it."""
    return captures.repartition("capture_id").dropDuplicates(["capture_id", "listing_rank"])


def appearance_order() -> Column:
    """Sort key of appearances: later capture first when maximised."""
    return F.struct(F.col("captured_at"), F.col("capture_id"), -F.col("listing_rank"))


def latest_per(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]) -> DataFrame:
    """For each ``keys`` group, the ``columns`` of the row maximising ``order``."""
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])
    )


def latest_appearance(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per post_id, ``columns`` from its latest appearance."""
    cols = [c for c in columns if c != "post_id"]
    return latest_per(captures, ["post_id"], appearance_order(), cols)


def authoritative_captures(runs: DataFrame) -> DataFrame:
    """Per (community, snapshot_date): the succeeded run with the greatest
    started_at (ties: greatest capture_id), with that run's started_at."""
    ok = runs.where(F.col("status") == SUCCEEDED)
    return ok.groupBy("community", "snapshot_date").agg(
        F.max_by(F.struct("capture_id", "started_at"), F.struct("started_at", "capture_id")).alias("_run")
    ).select("community", "snapshot_date", F.col("_run.capture_id").alias("capture_id"),
             F.col("_run.started_at").alias("started_at"))


def daily_listing(captures: DataFrame, runs: DataFrame, n: int = 50) -> DataFrame:
    """Ranks 1..n of each community-day's authoritative capture, copies once.

    The join is on capture_id; adaptive execution broadcasts the run side when
    its measured size is below the broadcast threshold and sort-merges it
    otherwise."""
    chosen = authoritative_captures(runs).select("capture_id")
    kept = captures.where(F.col("listing_rank").between(1, n)).join(chosen, "capture_id", "left_semi")
    # One capture per community-day, so partitioning by the day keeps each
    # listing (at most n rows) together; copies are identical rows, so the
    # extra keys do not change which rows are duplicates, and the per-day
    # reports downstream need no further shuffle.
    keys = ["community", "snapshot_date", "capture_id", "listing_rank"]
    return kept.repartition("community", "snapshot_date").dropDuplicates(keys)


def top_n(captures: DataFrame, n: int = 50) -> DataFrame:
    """Per capture, the rows with the n smallest listing_rank values.

    The rank order is the source's own; the filter on ``row_number`` lets
    Spark insert a group limit before the shuffle."""
    w = Window.partitionBy("capture_id").orderBy("listing_rank")
    return (
        dedup_captures(captures)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= n)
        .drop("_pos")
    )


def project_posts(captures: DataFrame, tz: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Flatten captured posts to the 14 post columns (plus ``keep`` columns first)."""
    cols = {
        "title": F.col("title"),
        "score": F.col("score"),
        "url": F.col("url"),
        "author": PF.author_name("author"),
        "num_comments": F.col("num_comments"),
        "created_utc": PF.epoch_to_timestamp("created_utc", tz),
        "link_flair_text": F.col("link_flair_text"),
        "upvote_ratio": F.col("upvote_ratio"),
        "title_length": PF.title_length("title"),
        "is_self": F.col("is_self"),
        "total_awards_received": F.col("total_awards_received"),
        "over_18": F.col("over_18"),
        "distinguised": F.col("distinguished"),
        "subreddit_subscribers": F.col("subreddit_subscribers"),
    }
    return captures.select(*[F.col(k) for k in keep], *[cols[c].alias(c) for c in WIDE_COLUMNS])
