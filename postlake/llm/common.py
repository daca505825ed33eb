"""Steps that several corpus operators share.

Documents come as a DataFrame with an id and a text column.  Work that Spark
SQL cannot express runs over Arrow batches, cut so that a worker holds a few
megabytes of text at a time, whatever the number of rows in a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def plain_names(docs: DataFrame) -> dict[str, str]:
    """A name for each column that no operator adds, for work on tables with columns of any name."""
    return {name: f"c{i}" for i, name in enumerate(docs.columns)}


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    checksum = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return checksum % 3 == 1


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(batches: Iterable[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        col = batch.column(batch.schema.get_field_index(text))
        size = np.cumsum(pc.fill_null(pc.binary_length(col), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; nulls are empty."""
    col = pc.fill_null(col, "").cast(pa.large_binary())
    bounds = np.frombuffer(col.buffers()[1], np.int64)[col.offset:col.offset + len(col) + 1]
    data = np.frombuffer(col.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 8)] + [(1 << 64) - 1], np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash and the length of every white-space separated word, and
    the offsets of the documents among the words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sizes = stops - starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = _LOWER[data] if lower else data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        left = np.minimum(sizes[todo] - at, 8)
        out[todo] = mix((out[todo] * np.uint64(3)) ^ (eight[starts[todo] + at] & _TAIL[left]))
        at += 8
        todo = todo[sizes[todo] > at]
    return out, sizes, np.searchsorted(starts, bounds)


def labelled_ids(labels: DataFrame, label: str, limit: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """Labelled ids outside the held-out third; with a ``limit`` at most so many, a fixed
    random choice.  Rows without id or label do not count; an id that is
    labelled repeatedly takes its largest label."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out(id_col))
    ids = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
    return ids if limit is None else ids.orderBy(F.xxhash64("_id"), "_id").limit(limit)


def with_labels(docs: DataFrame, ids: DataFrame, id_col: str, text: str) -> DataFrame:
    """Texts and labels of a bounded set of ids, each different text once."""
    known = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("text")).join(F.broadcast(ids), "_id")
    return known.groupBy(F.xxhash64("text").alias("_h")).agg(
        F.min_by("text", "_id").alias("text"), F.min_by("_label", "_id").alias("label")).drop("_h")
