"""Shared pieces of the streaming jobs: sources, runs and upsert logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def large_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk of the executors,
    snapshotted to the checkpoint) rather than on the JVM heap, for jobs
    whose state grows with the number of keys ever seen.  Applies to
    queries started afterwards, unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files: int | None = None, **options) -> DataFrame:
    """A file-source stream with an explicit schema, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def run_available(writer) -> None:
    """Process everything that has arrived, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_log_writer(out: str):
    """foreachBatch handler appending each micro-batch's updated rows to a
    log folder keyed by batch id; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
    return write


def _base_batch(spark: SparkSession, out: str) -> int | None:
    from postlake.session import FileSystem
    fs = FileSystem(spark, out)
    bases = [p.rsplit("=", 1)[-1] for p in fs.list_dirs(f"{out}/base") if "upto=" in p]
    return max(int(b) for b in bases) if bases else None


def latest_versions(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Serving view of an upsert log: the newest version of every key.

    Reads the newest compacted base (if any) and only the log batches after
    it; the batch number is a partition column, so older batches are pruned
    from the scan."""
    from postlake.session import FileSystem
    full = T.StructType(list(schema.fields)).add("batch", T.LongType())
    if not FileSystem(spark, out).exists(f"{out}/log"):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(full).parquet(f"{out}/log")
    base_batch = _base_batch(spark, out)
    if base_batch is not None:
        base = spark.read.schema(full).parquet(f"{out}/base/upto={base_batch}")
        log = base.unionByName(log.where(F.col("batch") > base_batch))
    cols = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols, "batch"), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in cols])


def compact_log(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> int:
    """Fold the upsert log into a new base: one row per key with the batch
    its version came from.  Later reads start from this base.  Returns the
    newest batch folded in."""
    full = T.StructType(list(schema.fields)).add("batch", T.LongType())
    upto = spark.read.schema(full).parquet(f"{out}/log").agg(F.max("batch")).first()[0]
    if upto is None:
        return -1
    cols = [f.name for f in schema.fields if f.name not in keys]
    batches = spark.read.schema(full).parquet(f"{out}/log").where(F.col("batch") <= upto)
    base_batch = _base_batch(spark, out)
    if base_batch is not None:
        batches = spark.read.schema(full).parquet(f"{out}/base/upto={base_batch}").unionByName(
            batches.where(F.col("batch") > base_batch))
    folded = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols, "batch"), F.col("batch")).alias("_v"))
    folded = folded.select(*keys, *[F.col("_v")[c].alias(c) for c in cols], F.col("_v.batch").alias("batch"))
    folded.repartition(*keys).write.mode("errorifexists").parquet(f"{out}/base/upto={upto}")
    return int(upto)
