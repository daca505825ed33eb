"""Near duplicates: MinHash bands propose pairs, odd sketches estimate them,
full shingle sets confirm them.

A document is its set of distinct word shingles.  Documents with equal sets
are one class from the start, so exact copies never form pairs.  Bands of
MinHash values put similar classes into common buckets.  The samples are also
folded into a bitmap in which every sample flips one bit; the number of
differing bits of two bitmaps estimates a high similarity precisely, and only
pairs that may reach the threshold are confirmed on their full sets.

Pairs are proposed in two steps, so that a large group of similar texts does
not give all of its pairs.  First every class meets the least one of each
of its buckets.  After that, only classes that share a bucket and are still
in different components meet."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import chunks, mix, read_parquet, text_bytes, word_hashes
from postlake.operators.graph import connected_components
from postlake.session import saved

SHINGLE_WORDS = 5
SAMPLES = 384
# Share of the pairs right at the threshold that may miss each other in all bands.
MISSED = 1 / 80_000
# Values that all bands take together, unless bands of one value need more.
BAND_VALUES = 150
BITS = 1024
# Standard deviations that an estimate may lie below the threshold before a pair is left out.
SLACK = 4.5
# Classes of one bucket that a task compares at once; larger buckets are dealt out in pairs of blocks.
BLOCK = 4096
# Slots of the fixed-size table of wanted ids (64 in each row).
SLOTS = 1 << 23

_FACTORS = np.random.default_rng(20).integers(1, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of values in each, so that pairs at the threshold
    meet in a band but for a share of ``MISSED``.  Longer bands bring fewer unlike
    pairs together, so they are as long as ``BAND_VALUES`` allows."""
    def bands(rows: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** rows))

    if not 0 < percent <= 100 or bands(1) > SAMPLES:
        raise ValueError(f"{SAMPLES} samples cannot find pairs of {percent} % common shingles")
    rows = 1
    while bands(rows + 1) * (rows + 1) <= BAND_VALUES:
        rows += 1
    return bands(rows), rows


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.  A text of fewer
    words is one shingle; one without words has none."""
    words, _, bounds = word_hashes(*text_bytes(text))
    n = np.diff(bounds)
    whole = np.zeros(len(words), np.uint64)
    if len(words) >= SHINGLE_WORDS:
        runs = words[:len(words) - SHINGLE_WORDS + 1].copy()
        for k in range(1, SHINGLE_WORDS):
            runs = mix(runs * np.uint64(3) ^ words[k:len(words) - SHINGLE_WORDS + 1 + k])
        whole[:len(runs)] = runs
    out = []
    for start, count in zip(bounds[:-1].tolist(), n.tolist()):
        if count >= SHINGLE_WORDS:
            own = np.sort(whole[start:start + count - SHINGLE_WORDS + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif count:
            value = np.full(1, count, np.uint64)
            for w in words[start:start + count]:
                value = mix(value * np.uint64(5) ^ w)
            out.append(value)
        else:
            out.append(words[:0])
    return out


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SAMPLES`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(best, (_FACTORS[:, None] * values[None, at:at + 512]).min(axis=1), out=best)
    return best


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words for rows of MinHash samples; each sample flips one bit."""
    place = mix(samples.astype(np.uint64) | (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(BITS)
    flat = place.astype(np.int64) + np.arange(len(samples))[:, None] * BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * BITS).reshape(-1, BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1, bitorder="little").view("<i8")


def most_differing_bits(threshold: float) -> int:
    """Differing bits beyond which two sketches are too unlike to reach ``threshold``."""
    differing = SAMPLES * (1 - threshold) + SLACK * (SAMPLES * threshold * (1 - threshold)) ** 0.5
    # Every differing sample flips one bit in either sketch; some flips cancel.
    ones = BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * differing))
    return int(ones + 2 * ones**0.5 / 2) + 1


def _sketched(batches: Iterator[pa.RecordBatch], n_bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        samples = np.array([min_hashes(s) for s in sets])
        bands = samples[:, :n_bands * rows].reshape(-1, n_bands, rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), bands.shape[:2]).copy()
        for k in range(rows):
            keys = mix(keys * np.uint64(3) ^ bands[:, :, k])
        digest = [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))]).tobytes() if len(s)
                  else None for s in sets]
        def as_lists(x):
            return pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel().view(np.int64)))

        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
             as_lists(keys), as_lists(odd_sketches(samples))], ["id", "n_shingles", "digest", "bands", "sketch"])


def _alike(threshold: float) -> Column:
    """Whether two classes (columns of a and b) may reach the threshold."""
    bits = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(BITS // 64)),
               F.lit(0))
    return (bits <= most_differing_bits(threshold)) & (
        F.least("a.n_shingles", "b.n_shingles") >= threshold * F.greatest("a.n_shingles", "b.n_shingles"))


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id may be among ``ids``.  The broadcast table has at
    most one row for 64 slots, whatever the number of ids; a few other
    documents pass, which the following join removes."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    table = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    return docs.withColumn("slot", slot).withColumn("w", F.expr("slot div 64")).join(F.broadcast(table), "w").where(
        F.expr("getbit(bits, cast(slot % 64 as int)) = 1")).select("id", "text")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = saved(pairs, "similar-pairs")
    texts = _wanted(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            linked = []
            for x, y in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both.select("a", "b", "text", "other").mapInArrow(check, "a long, b long")


def _between_components(percent: int):
    """Pairs of one bucket (or of two of its blocks) that lie in different
    components and may reach the threshold, in their first common band only."""
    limit = most_differing_bits(percent / 100)

    def pairs(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        own, component, size, block, band, first, second = (rows[c].to_numpy() for c in (
            "id", "component", "n_shingles", "block", "band", "first_block", "second_block"))
        sketch, bands = (rows[c].chunk(0).flatten().to_numpy().reshape(len(own), -1) for c in ("sketch", "bands"))
        names, counts = np.unique(component, return_counts=True)
        large = names[counts.argmax()]
        a, b = [own[:0]], [own[:0]]
        for i in np.flatnonzero(component != large):  # each pair has a member outside the largest component
            fits = (component != component[i]) & ((component == large) | (own > own[i]))
            if first[0] != second[0]:
                fits &= block != block[i]
            near = np.flatnonzero(fits & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
            if len(near):
                near = near[np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1) <= limit]
                near = near[~(bands[near, :band[0]] == bands[i, :band[0]]).any(axis=1)]
                a.append(np.minimum(own[near], own[i]))
                b.append(np.maximum(own[near], own[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Two documents are linked if 100 times their common shingles are at least
    ``percent`` times all shingles of both.  ``component_id`` is the least id
    that links lead to; the document with that id is kept.  A-Z count as
    a-z.  Documents without words (or with a null text) have no links.  Rows
    that share an id count as one document with the links of each; a row
    without id has no component and is kept.  An empty table gives an empty
    result."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shape = band_shape(percent)
    sketched = saved(docs.mapInArrow(
        lambda batches: _sketched(batches, *shape), "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"), "sketches")
    classes = saved(sketched.where(F.col("digest").isNotNull() & F.col("id").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("class")), "equal-sets")
    members = sketched.join(classes, "digest")
    nodes = saved(members.where(F.col("id") == F.col("class")).select("id", "n_shingles", "bands", "sketch"), "classes")

    held = nodes.select("id", F.posexplode("bands").alias("band", "key"))
    least = held.groupBy("band", "key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
    least = saved(least.where(F.col("n") > 1), "buckets")
    stars = held.join(least, ["band", "key"]).where(F.col("id") != F.col("b")).select(
        F.col("id").alias("a"), "b").distinct()
    facts = nodes.select("id", "n_shingles", "sketch")
    stars = stars.join(facts.alias("a"), F.col("a") == F.col("a.id")).join(
        facts.alias("b"), F.col("b") == F.col("b.id")).where(_alike(percent / 100)).select("a", "b")
    links = saved(_confirmed(stars, docs, percent), "links")
    ids = nodes.select("id").distinct()
    parts = saved(connected_components(ids, links.toDF("src", "dst")), "components")

    # Only buckets that still hold several components can add links.
    placed = nodes.join(parts, "id")
    grouped = placed.select("id", "component", F.posexplode("bands").alias("band", "key")).join(
        least.select("band", "key"), ["band", "key"])
    mixed = grouped.groupBy("band", "key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("n")).where(
        F.col("lo") != F.col("hi")).select("band", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = grouped.join(mixed, ["band", "key"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, "block").alias("first_block"), F.greatest(x, "block").alias("second_block")))
    dealt = dealt.select("id", "band", "key", "block", F.inline(meets))
    more = dealt.join(placed, "id").groupBy("band", "key", "first_block", "second_block").applyInArrow(
        _between_components(percent), "a long, b long").distinct()
    links = links.union(_confirmed(more, docs, percent))
    parts = connected_components(ids, links.toDF("src", "dst"))

    by_class = classes.join(parts, classes["class"] == parts["id"]).select("digest", "component")
    return sketched.select("id", "n_shingles", "digest").join(by_class, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_duplicates(read_parquet(spark, folder, "documents"))
