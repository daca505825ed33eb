"""Streaming jobs over raw-zone landings: a landing monitor and the refresh
that keeps the curated table on the newest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake import functions as PF
from postlake.operators import curate as K
from postlake.plans.pipelines import NoValidScore, checked_bounds, curate
from postlake.schemas import RAW_NARROW_ROWS, RAW_WIDE_ROWS, WIDE_TEXT
from postlake.sources import catalog, csv, raw_zone
from postlake.sources.publish import publish, published
from postlake.streaming.common import file_stream, large_state, latest_versions, run_available, upsert_log_writer

LANDINGS = T.StructType([
    T.StructField("layout", T.StringType()), T.StructField("community", T.StringType()),
    T.StructField("landed_day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("files", T.LongType()), T.StructField("snapshots", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])


def landing_monitor(spark: SparkSession, wide_source: str, narrow_source: str, out: str,
                    checkpoint: str) -> DataFrame:
    """Rows, files, snapshots and late rows per layout, community and UTC
    landing day, from the streams of landed wide and narrow records.
    Files that arrive late count like any other."""
    large_state(spark)
    cols = ["source_file", "landed_at", "community", "snapshot_date"]
    wide = file_stream(spark, wide_source, RAW_WIDE_ROWS).select(F.lit("wide").alias("layout"), *cols)
    narrow = file_stream(spark, narrow_source, RAW_NARROW_ROWS).select(F.lit("narrow").alias("layout"), *cols)
    both = wide.unionByName(narrow).withColumn("_event", PF.ntz_to_instant("landed_at"))
    late = F.datediff(F.to_date("landed_at"), PF.text_date("snapshot_date")) > 1
    agg = (
        both.groupBy("layout", "community", F.window("_event", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
             F.size(F.collect_set("snapshot_date")).cast("bigint").alias("snapshots"),
             F.count(F.when(late, 1)).alias("late_rows"))
        .select("layout", "community", F.to_date(PF.instant_to_ntz("w.start")).alias("landed_day"),
                "rows", "files", "snapshots", "late_rows")
    )
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(out)))
    run_available(writer)
    return latest_versions(spark, out, ["layout", "community", "landed_day"], LANDINGS)


def _published_day(spark: SparkSession, control: str):
    from postlake.session import FileSystem
    if not FileSystem(spark, control).exists(control):
        return None
    row = spark.read.schema("day string").json(control).first()
    return row["day"] if row else None


def refresh_curated(spark: SparkSession, raw_root: str, community: str, out_path: str,
                    table: str, checkpoint: str, name: str = "curated_posts") -> DataFrame:
    """Keep ``table`` equal to the curation of ``community``'s newest snapshot.

    Each micro-batch of newly landed raw files is only a signal: the handler
    finds the newest snapshot_date of the community in it and, unless that
    day is older than the published one, curates the whole current
    partition of that day from the raw zone and republishes.  Late older
    days change nothing; a re-landing of the published day replaces it;
    replays and restarts give the same table.  A day without any valid score
    is recorded beside the table, and the next newest day that arrived is taken."""
    control, skipped = f"{out_path}._published_day", f"{out_path}._skipped_days"
    schema = T.StructType(list(WIDE_TEXT.fields)).add("community", "string").add("snapshot_date", "string")
    stream = file_stream(spark, raw_zone.raw_path(raw_root), schema, fmt="csv", header="true",
                         multiLine="true", quote='"', escape='"', ignoreMissingFiles="true")
    stream = stream.where(F.col("community") == community)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = _published_day(spark, control)
        arrived = batch.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()
        for day in sorted((r[0] for r in arrived.collect()), reverse=True):
            if current is not None and day < current:
                return
            complete = K.drop_incomplete(csv.read_csv(
                spark, raw_zone.partition_path(raw_root, community, day), WIDE_TEXT))
            try:
                lo, hi = checked_bounds(complete)
            except NoValidScore:
                spark.createDataFrame([(day,)], "day string").coalesce(1).write.mode("append").json(skipped)
                continue
            publish(curate(complete, lo, hi), out_path, name)
            catalog.register_table(spark, table, published(spark, out_path))
            spark.createDataFrame([(day,)], "day string").coalesce(1).write.mode("overwrite").json(control)
            return

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    return spark.table(table)
