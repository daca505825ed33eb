"""Stored tables that are always complete to a reader.

A table's folder holds data folders, each written once under a new name, and
numbered commit records.  A record is one small file that names the data
folders of the whole table.  It appears by a single rename after all data is
written, so a writer that stops at any step leaves the previous table as it was.

Folders that no record names any more are left for a retention job: readers
that began with an older record still use them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.session import FileSystem

BUCKETS = 32


def latest_record(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number and content (part name to data folder) of the newest commit; 0 and nothing without one."""
    fs = FileSystem(spark, root)
    records = [p for p in fs.list_files(f"{root}/commits") if p.endswith(".json")]
    if not records:
        return 0, {}
    return int(records[-1].rsplit("/", 1)[-1].removesuffix(".json")), json.loads(fs.read_text(records[-1]))


def commit(spark: SparkSession, root: str, number: int, parts: dict[str, str]) -> None:
    """Make ``parts`` the table by commit ``number``; fails if another writer has taken that number."""
    fs = FileSystem(spark, root)
    target = f"{root}/commits/{number:012d}.json"
    fs.mkdirs(f"{root}/commits")
    draft = f"{root}/commits/{uuid.uuid4().hex}.draft"
    fs.write_text(draft, json.dumps(parts))
    if fs.exists(target):
        fs.delete_own(draft)
        raise RuntimeError(f"another writer has committed {target}")
    fs.rename(draft, target)


def read_table(spark: SparkSession, root: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
    """The table of the newest commit, or some parts of it; empty if there are none."""
    _, record = latest_record(spark, root)
    folders = [f"{root}/{folder}" for part, folder in record.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert(spark: SparkSession, root: str, update: DataFrame, key: str,
           combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``update`` into the table at ``root``, stored in hash buckets of ``key``.

    Only buckets that ``update`` touches are read and written anew.
    ``combine`` makes the new rows of a set of keys from old and new ones together, in the same
    columns; ``update`` has gone through it already, so a new table takes it as it is.
    The number of buckets stays what it was when the table began.  Returns the whole table."""
    number, record = latest_record(spark, root)
    buckets = int(record.get("buckets", buckets))
    of_key = F.pmod(F.xxhash64(key), F.lit(buckets))
    if record:
        touched = [str(r[0]) for r in update.select(of_key).distinct().collect()]  # at most one row for each bucket
        update = combine(read_table(spark, root, update.schema, touched).unionByName(update))
    folder = f"data-{uuid.uuid4().hex[:12]}"
    update.withColumn("bucket", of_key).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    written = [d.rsplit("=", 1)[-1] for d in FileSystem(spark, root).list_dirs(f"{root}/{folder}")]
    if written:
        parts = {b: f"{folder}/bucket={b}" for b in written}
        commit(spark, root, number + 1, {**record, **parts, "buckets": str(buckets)})
    return read_table(spark, root, update.schema, [str(b) for b in range(buckets)])
