"""Shards of limited size by extendible hashing.

Every document has a hash; a shard is the set of documents whose hashes begin
with the same bits.  Only a shard over the byte limit splits on its next bit, so
that shards need different numbers of bits and adding documents moves only
those of the shards that split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import read_parquet
from postlake.session import saved

SHARD_BYTES = 16 << 20


def _prefix(bits: int):
    """The first ``bits`` bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``shard`` (its
    hash bits; empty if one shard holds everything), ``shard_bytes`` and
    ``shard_documents``.

    No shard is over ``limit`` bytes of UTF-8 text unless no bit can split it:
    a single longer document, or rows alike in id and text.  Rows without an
    id are told apart by their place in the input.  A null text has no bytes."""
    place = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rows = saved(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col), place).alias("hash"),
                             F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")), "hashes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(60, max(0, math.ceil(math.log2(max(total, 1) / limit))) + 3)
    while True:  # cells of the directory: prefixes so long that none that can be split is over the limit
        cells = saved(rows.groupBy(_prefix(bits).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n"),
            (F.min("hash") != F.max("hash")).alias("splits")), "hash-cells")
        if bits >= 60 or cells.where(F.col("splits") & (F.col("n_bytes") > limit)).isEmpty():
            break
        bits = min(60, bits + 4)

    # A cell belongs to the shortest prefix that fits, or to itself.
    depths = F.sequence(F.lit(0), F.lit(bits))
    prefixes = cells.select("cell", "n_bytes", "n", F.explode(depths).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, cast({bits} - depth as int))"))
    sums = prefixes.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_documents"))
    fitting = sums.where((F.col("shard_bytes") <= limit) | (F.col("depth") == bits))
    leaf = prefixes.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes", "shard_documents")).alias("leaf"))
    named = leaf.select("cell", F.expr("if(leaf.depth = 0, '', lpad(bin(leaf.prefix), leaf.depth, '0'))").alias("shard"),
                        "leaf.shard_bytes", "leaf.shard_documents")
    return rows.withColumn("cell", _prefix(bits)).join(named, "cell").select(
        F.col("id").alias(id_col), "n_bytes", "shard", "shard_bytes", "shard_documents")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_parquet(spark, folder, "documents"))
