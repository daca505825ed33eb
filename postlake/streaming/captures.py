"""Streaming jobs over arriving capture files (the listing_captures schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake import functions as PF
from postlake.operators import captures as C
from postlake.schemas import LISTING_CAPTURES
from postlake.streaming.common import (file_stream, large_state, latest_versions, run_available,
                                       upsert_log_writer)


def ingest_captures(spark: SparkSession, source: str, bronze: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Append arriving captures to a bronze table partitioned by snapshot_date,
    one row per captured position.

    Deduplication keeps the seen (capture_id, listing_rank) keys in the
    state store, so copies arriving in later micro-batches or after a restart
    are dropped.  No watermark: a capture may arrive days after its day and
    is never discarded as late."""
    large_state(spark)
    stream = file_stream(spark, source, LISTING_CAPTURES, max_files=max_files)
    deduped = stream.dropDuplicates(["capture_id", "listing_rank"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("snapshot_date")
              .option("path", bronze))
    run_available(writer)
    return spark.read.schema(LISTING_CAPTURES).parquet(bronze).select(*LISTING_CAPTURES.fieldNames())


HOURLY = T.StructType([
    T.StructField("community", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("rows", T.LongType()),
    T.StructField("captures", T.LongType()), T.StructField("posts", T.LongType()),
    T.StructField("max_score", T.LongType()),
])


def hourly_capture_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Hourly counts of captured positions, captures and posts per community.

    Tumbling one-hour event-time windows on captured_at.  No watermark: files
    may arrive days late, and their hours are then counted anew.  Distinct counts are sizes of per-window sets (copies collapse there)."""
    large_state(spark)
    stream = file_stream(spark, source, LISTING_CAPTURES, max_files=max_files)
    stream = stream.withColumn("_event", PF.ntz_to_instant("captured_at"))
    agg = (
        stream.groupBy("community", F.window("_event", "1 hour").alias("w"))
        .agg(F.size(F.collect_set(F.struct("capture_id", "listing_rank"))).cast("bigint").alias("rows"),
             F.size(F.collect_set("capture_id")).cast("bigint").alias("captures"),
             F.size(F.collect_set("post_id")).cast("bigint").alias("posts"),
             F.max("score").alias("max_score"))
        .select("community", PF.instant_to_ntz("w.start").alias("window_start"),
                PF.instant_to_ntz("w.end").alias("window_end"),
                "rows", "captures", "posts", "max_score")
    )
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(out)))
    run_available(writer)
    return latest_versions(spark, out, ["community", "window_start"], HOURLY)


POST_STATE = T.StructType([
    T.StructField("post_id", T.StringType()), T.StructField("community", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("author_name", T.StringType()), T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()), T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("last_snapshot", T.DateType()), T.StructField("last_captured_at", T.TimestampNTZType()),
    T.StructField("first_captured_at", T.TimestampNTZType()), T.StructField("times_seen", T.LongType()),
])


def post_latest_state_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Keep each post's latest captured values current as captures arrive.

    A streaming aggregation keyed by post_id holds the newest appearance
    (by captured_at, capture_id, smaller rank), the first capture time and
    the set of capture ids; an older capture arriving late cannot win the
    ``max_by``.  Updated posts of each micro-batch go to the upsert log."""
    payload = ["community", "title", "url", "author_name", "score", "num_comments",
               "upvote_ratio", "last_snapshot", "last_captured_at"]
    large_state(spark)
    stream = file_stream(spark, source, LISTING_CAPTURES, max_files=max_files).select(
        "post_id", "capture_id", "listing_rank", "captured_at", "community", "title", "url",
        F.col("author.name").alias("author_name"), "score", "num_comments", "upvote_ratio",
        F.col("snapshot_date").alias("last_snapshot"), F.col("captured_at").alias("last_captured_at"))
    agg = stream.groupBy("post_id").agg(
        F.max_by(F.struct(*payload), C.appearance_order()).alias("_l"),
        F.min("captured_at").alias("first_captured_at"),
        F.size(F.collect_set("capture_id")).cast("bigint").alias("times_seen"),
    ).select("post_id", *[F.col("_l")[c].alias(c) for c in payload], "first_captured_at", "times_seen")
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(out)))
    run_available(writer)
    return latest_versions(spark, out, ["post_id"], POST_STATE)
