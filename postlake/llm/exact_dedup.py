"""Exact duplicates by sorting document contents.

Texts count as equal when they are the same after every run of white space
became one space.  Sampled splitters deal the texts into key ranges, each
range is sorted (on disk where memory is short), so that equal texts become
neighbours, and neighbours are compared in full.  The ranges also split on
the id, so a text with very many copies spreads over several tasks; groups
that lie on a range's border are then joined by their full text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.llm.common import SPACE, chunks, read_parquet
from postlake.session import saved

# Bytes of a text that its sampled splitter holds; longer common beginnings are told apart by a hash.
SPLITTER_BYTES = 32
NO_ID = 2**63 - 1


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id`` (least id among
    its equal texts), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).

    A null text counts as empty.  Of rows that share text and id one is kept.
    A row without id is kept only if no equal text has one; ``keep_id`` is
    null if the whole group has none.  An empty table gives an empty result."""
    groups = _resolved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ["id"], leaders=False)
    return groups.select(
        F.col("id").alias(id_col), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size", "kept",
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that :func:`mark_duplicates` keeps, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _resolved(whole, ["row"], leaders=True).where("kept").select("row.*")


def _resolved(rows: DataFrame, carry: list[str], leaders: bool) -> DataFrame:
    """Sort, compare neighbours and join the groups that cross range borders.
    With ``leaders`` only the first row of each run of equal texts comes back."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(
        *carry, F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ").alias("_norm"))
    keyed = keyed.select("*", F.xxhash64("_norm").alias("_hash"),
                         F.substring(F.col("_norm").cast("binary"), 1, SPLITTER_BYTES).alias("_head"))
    ordered = keyed.repartitionByRange(ranges, "_head", "_hash", "_id").sortWithinPartitions(
        "_head", "_hash", "_norm", "_id").drop("_head")
    schema = T.StructType([ordered.schema[c] for c in carry] + [
        T.StructField("first_id", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("first", T.BooleanType()), T.StructField("text_sha256", T.StringType()),
        T.StructField("border", T.LongType()), T.StructField("border_text", T.StringType())])
    runs = saved(ordered.mapInArrow(_equal_runs(carry, leaders), schema), "equal-texts")

    # A range has two borders, so this table has a few rows per range, whatever the number of documents.
    edges = runs.where(F.col("border_text").isNotNull()).select("border", "border_text", "first_id", "size")
    joined = edges.groupBy("border_text").agg(
        F.min("first_id").alias("least"), F.sum("size").alias("total"),
        F.min(F.struct("first_id", "border")).alias("winner"))
    edges = edges.join(joined, "border_text").select("border", "least", "total", "winner.border")
    edges = edges.toDF("border", "least", "total", "winner")
    return runs.join(F.broadcast(edges), "border", "left").select(
        *carry, F.coalesce("least", "first_id").alias("keep_id"), F.coalesce("total", "size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("winner") == F.col("border"), F.lit(True))).alias("kept"), "text_sha256")


def _equal_runs(carry: list[str], leaders: bool):
    """Find runs of equal texts in one sorted range.

    Texts with the same hash form a block.  A block is given out once the
    next one begins; until then only the carried columns, one text for each
    run and the counts are held.  Runs of the range's first and last block may go on
    in another range and carry a border number and, once, their text."""
    def rows_out(held: pa.RecordBatch, run: np.ndarray, block: np.ndarray, first: np.ndarray, info: dict,
                 last: int | None, part: int) -> pa.RecordBatch:
        border = (block == 0) | (block == last) if last is not None else block == 0
        facts = [info[r] for r in run.tolist()]
        arrays = [held.column(i) for i in range(held.num_columns)] + [
            pa.array([x[0] for x in facts], pa.int64()), pa.array([x[1] for x in facts], pa.int64()), pa.array(first),
            pa.array([x[2] for x in facts], pa.string()), pa.array((part << 40) + run, pa.int64(), mask=~border),
            pa.array([x[3] if b and f else None for x, b, f in zip(facts, border, first)], pa.string())]
        return pa.RecordBatch.from_arrays(arrays, [*held.schema.names, "first_id", "size", "first", "text_sha256",
                                                   "border", "border_text"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        info: dict[int, list] = {}
        run_no = block_no = -1
        last_text = last_hash = held = None
        for batch in chunks(batches, "_norm"):
            n, text, hashes = batch.num_rows, batch.column("_norm"), batch.column("_hash").to_numpy()
            ids = batch.column("_id").to_numpy()
            first, opens = np.ones(n, bool), np.ones(n, bool)
            first[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
            opens[1:] = hashes[1:] != hashes[:-1]
            if last_text is not None:
                first[0], opens[0] = text[0].as_py() != last_text, hashes[0] != last_hash
            run, block = run_no + np.cumsum(first), block_no + np.cumsum(opens)
            for r, i in zip(run[first].tolist(), np.flatnonzero(first).tolist()):
                own = text[i].as_py()
                info[r] = [int(ids[i]), 0, hashlib.sha256(own.encode()).hexdigest(),
                           own if block[i] in (0, block[-1]) else None]
            for r, k in zip(*(x.tolist() for x in np.unique(run, return_counts=True))):
                info[r][1] += k
            run_no, block_no, last_text, last_hash = int(run[-1]), int(block[-1]), text[n - 1].as_py(), hashes[-1]
            new = (batch.select(carry), run, block, first)
            if leaders:
                new = (new[0].filter(pa.array(first)), run[first], block[first], first[first])
            held = [new] if held is None else [*held, new]
            if held[0][2].size and held[0][2][0] == block_no or not any(x[2].size for x in held):
                continue  # one block so far
            whole = pa.Table.from_batches([x[0] for x in held]).combine_chunks().to_batches()
            run, block, first = (np.concatenate([x[i] for x in held]) for i in (1, 2, 3))
            done = int(np.searchsorted(block, block_no))
            if done:
                yield rows_out(whole[0].slice(0, done), run[:done], block[:done], first[:done], info, None, part)
            held = [(whole[0].slice(done), run[done:], block[done:], first[done:])]
            info = {r: x for r, x in info.items() if r >= (run[done] if done < len(run) else run_no)}
        if held:
            for rows, run, block, first in held:
                if rows.num_rows:
                    yield rows_out(rows, run, block, first, info, block_no, part)

    return apply


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return mark_duplicates(read_parquet(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH n AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM n
"""
