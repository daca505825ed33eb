"""Publish a result as a fixed number of Parquet files with stable names.

Steps: write to a new folder, rename the part files to ``<name>`` (one file)
or ``<name>-00000`` .. (several), check every rename, the file count and the
row count, then commit: one small record names the new folder as the
publication.  Until then readers find the previous publication complete,
whatever step a run stops at, and readers that began with it can finish."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.session import FileSystem
from postlake.sources import commits


def file_names(name: str, num_files: int) -> list[str]:
    if num_files == 1:
        return [f"{name}.parquet"]
    return [f"{name}-{i:05d}.parquet" for i in range(num_files)]


def publish(df: DataFrame, path: str, name: str, num_files: int = 1) -> list[str]:
    """Replace the publication at ``path`` with ``df`` as ``num_files`` files.

    ``repartition`` (not ``coalesce``) keeps the upstream work parallel; only
    the final write runs in ``num_files`` tasks.  Empty partitions get an
    empty file each, so the count is exact.  Returns the file paths, which
    share one folder (see :func:`published`)."""
    spark: SparkSession = df.sparkSession
    path = path.rstrip("/")
    token = uuid.uuid4().hex[:12]
    staging = f"{path}/data-{token}"
    fs = FileSystem(spark, path)
    number, _ = commits.latest_record(spark, path)
    seen = Observation(f"publish_{token}")
    try:
        df.repartition(num_files).observe(seen, F.count(F.lit(1)).alias("rows")) \
            .write.mode("errorifexists").parquet(staging)
        parts = [p for p in fs.list_files(staging) if p.rsplit("/", 1)[-1].startswith("part-")]
        while len(parts) < num_files:  # Spark writes no file for an empty partition
            extra = f"{staging}/empty-{len(parts)}"
            spark.createDataFrame([], df.schema).coalesce(1).write.parquet(extra)
            moved = f"{staging}/part-empty-{len(parts)}.parquet"
            fs.rename(next(p for p in fs.list_files(extra) if p.rsplit("/", 1)[-1].startswith("part-")), moved)
            fs.delete_own(extra)
            parts.append(moved)
        names = file_names(name, num_files)
        for src, new in zip(parts, names):
            fs.rename(src, f"{staging}/{new}")
        written = sorted(p.rsplit("/", 1)[-1] for p in fs.list_files(staging)
                         if p.endswith(".parquet"))
        if written != sorted(names):
            raise RuntimeError(f"unexpected files after rename: {written}")
        # Row count from the Parquet footers against the rows the write saw.
        stored, expected = spark.read.parquet(staging).count(), seen.get.get("rows", 0)
        if stored != expected:
            raise RuntimeError(f"staging holds {stored} rows, expected {expected}")
        commits.commit(spark, path, number + 1, {"all": f"data-{token}"})
    except Exception:
        if fs.exists(staging):
            fs.delete_own(staging)
        raise
    return [f"{staging}/{n}" for n in names]


def published(spark: SparkSession, path: str) -> str:
    """The folder of the current publication at ``path``."""
    _, record = commits.latest_record(spark, path.rstrip("/"))
    if not record:
        raise FileNotFoundError(f"nothing is published at {path}")
    return f"{path.rstrip('/')}/{record['all']}"
