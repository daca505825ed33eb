"""Approximate nearest neighbours by largest inner product.

Every vector falls into one bucket of each hash table: random directions are
cut into cells of a fixed width, and the cells of a few directions name a bucket.  A
query visits buckets in the order in which they are likely to hold its
neighbours, until enough of that likelihood is covered.  How far neighbours
lie is measured on a bounded sample of queries, so the number of visits
follows the data.  Vectors met in any table are compared exactly.

An extra coordinate gives all vectors the same length, after which the nearest
one is that of the largest inner product.  Equal vectors are searched for and found as one."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import erf, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import mix, read_parquet
from postlake.session import saved

NEAREST = 20
TABLES, CELL = 2, 3.0
# Vectors in a bucket on average; there are as many directions as that takes.
BUCKET = 4096
# Share of neighbours that the visited buckets should hold.
COVERED = 0.96
# Queries whose neighbours are searched exactly to learn how far they lie, and the share of them that lies within reach.
SAMPLE, WITHIN = 64, 0.75
# Vectors compared at a time.
BLOCK = 1024
# Neighbours that a task holds before it merges them.
HELD = 1_000_000


def usable(rows: DataFrame, vector: str) -> Column:
    """Whether a vector can take part: not null, not zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(col: pa.Array) -> np.ndarray:
    return col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(col), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of every row, with their ids; at the border ties go to smaller ids."""
    if scores.shape[1] > k:
        limit = np.partition(scores, -k, axis=1)[:, -k, None]
        keep = scores >= limit
        if keep.sum() > k * len(scores):
            order = np.argsort(ids, kind="stable")
            scores, ids = scores[:, order], ids[order]
            # Scores at the limit count from the left until the row is full.
            above, level = scores > limit, scores == limit
            keep = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
        rows, cols = np.nonzero(keep)
        return scores[rows, cols].reshape(-1, k), ids[cols].reshape(-1, k)
    return scores, np.broadcast_to(ids, scores.shape)


def _merged(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best different ids of every query among rows of query, id and score."""
    query, found, score = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((-score, found, query))
    query, found, score = query[order], found[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]))
    query, found, score = query[new], found[new], score[new]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    opens = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
    top = np.arange(len(query)) - np.repeat(opens, np.diff(np.append(opens, len(query)))) < k
    return query[top], found[top], score[top]


def _batches(rows: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows[0]), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[at:at + 100_000]) for x in rows], ["query", "id", "score"])


class Tables:
    """The directions and cells of all hash tables."""

    def __init__(self, size: int, length: float, count: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.length = length
        self.depth = max(1, round(log(max(2.0, count / BUCKET), 2)))
        self.directions = rng.normal(size=(TABLES, size + 1, self.depth))
        self.width = CELL * length
        self.shift = rng.uniform(0, self.width, (TABLES, 1, self.depth))

    def places(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Place along each direction in cell widths, by table, vector and direction."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.length**2 - (vectors**2).sum(axis=1)))
        return (np.column_stack([vectors, rest]) @ self.directions + self.shift) / self.width

    @staticmethod
    def bucket(table: int, cells: np.ndarray) -> np.ndarray:
        """A number for the cells of each row."""
        key = np.full(len(cells), table + 1, np.uint64)
        for column in cells.T:
            key = mix(key * np.uint64(3) ^ column.astype(np.int64).astype(np.uint64))
        return key.astype(np.int64)

    def visits(self, place: np.ndarray, reach: float) -> np.ndarray:
        """Cells of the buckets that most likely hold a vector at distance
        ``reach`` from a query, best first, until they cover its share of neighbours.

        Along a direction the difference of two vectors is normally
        distributed with their distance as its deviation; directions are independent."""
        need = 1 - (1 - COVERED) ** (1 / TABLES)
        deviation = max(reach / self.width, 1e-6) * sqrt(2)
        ladders = []
        for x in place.tolist():
            home, far = int(np.floor(x)), int(5 * deviation) + 2
            cells = [(0.5 * (erf((c + 1 - x) / deviation) - erf((c - x) / deviation)), c) for c in range(home - far, home + far + 1)]
            ladders.append([(-log(p), c) for p, c in sorted(cells, reverse=True) if p > 1e-9])
        # Each step moves one direction to its next cell, never one before the last moved: no bucket comes twice.
        heap, found, sure = [(sum(x[0][0] for x in ladders), (0,) * len(ladders), 0)], [], 0.0
        while heap and sure < need:
            cost, steps, moved = heapq.heappop(heap)
            found.append([ladder[s][1] for ladder, s in zip(ladders, steps)])
            sure += exp(-cost)
            for i in range(moved, len(steps)):
                if steps[i] + 1 < len(ladders[i]):
                    more = cost + ladders[i][steps[i] + 1][0] - ladders[i][steps[i]][0]
                    heapq.heappush(heap, (more, (*steps[:i], steps[i] + 1, *steps[i + 1:]), i))
        return np.array(found)


def _distance_of_neighbours(points: DataFrame, queries: DataFrame, length: float, k: int) -> float:
    """How far the k-th neighbour lies, over a bounded sample of queries compared with all vectors."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    asked = _matrix(sample["vector"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(asked), k), -np.inf)
        for batch in batches:
            if batch.num_rows:
                both = np.concatenate([top, asked @ _matrix(batch.column("vector")).T], axis=1)
                top = -np.partition(-both, k - 1, axis=1)[:, :k]
        rows, cols = np.nonzero(np.isfinite(top))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(top[rows, cols])], ["query", "score"])

    best = points.select("vector").mapInArrow(compare, "query long, score double").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("rank") <= k)
    last = {r["query"]: r["score"] for r in best.groupBy("query").agg(F.min("score").alias("score")).collect()}
    square = [length**2 + float(asked[q] @ asked[q]) - 2 * score for q, score in last.items()]
    return float(np.sqrt(max(0.0, np.quantile(square, WITHIN))))


def _blocks(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of ``bucket``, ``id`` and ``vector`` packed into blocks of one bucket each.

    Large buckets are spread over several tasks, so a bucket of any size is never held whole."""
    near = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            edges = np.flatnonzero(np.diff(bucket)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(bucket)]):
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("bucket")[:1], pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                         pa.array([_matrix(part.column("vector")).tobytes()], pa.binary())],
                        ["bucket", f"{prefix}_ids", f"{prefix}_vectors"])

    return near.mapInArrow(pack, f"bucket long, {prefix}_ids binary, {prefix}_vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each row of ``queries`` among the rows of
    ``vectors`` with another id: ``query_id``, ``rank`` from 1, ``id_col`` and
    ``score``, the inner product.

    Ties go to the smaller id.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than the longest.  Rows alike
    in id and vector count once.  Where fewer than ``k`` others exist, all may be found; an
    empty table gives an empty result."""
    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable(rows, vector_col) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    rows, asked = clean(vectors), clean(queries)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    # Equal vectors are one point; of its ids only the k + 1 smallest can be among the k nearest others.
    copies = Window.partitionBy("vector").orderBy("id")
    points = saved(rows.distinct().withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).groupBy(
        "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "vector"),
        "points")
    asked = asked.distinct()
    wanted = saved(asked.groupBy("vector").agg(F.min("id").alias("id")), "questions")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, length = points.agg(F.count("*"), F.sqrt(F.max(square))).first()
    schema = "query_id long, rank int, id long, score double"
    if not count or wanted.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    # A query usually finds itself, so one more is searched for.
    tables = Tables(size, length, count)
    reach = _distance_of_neighbours(points, wanted, length, min(k + 1, count))

    def hashed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = tables.places(_matrix(batch.column("vector")), query) if batch.num_rows else []
                for t, own in enumerate(places):
                    if query:
                        cells = [tables.visits(x, reach) for x in own]
                        rows = np.repeat(np.arange(len(own)), list(map(len, cells)))
                        buckets = tables.bucket(t, np.concatenate(cells))
                    else:
                        rows, buckets = np.arange(len(own)), tables.bucket(t, np.floor(own))
                    for at in range(0, len(rows), 10_000):
                        part = batch.take(pa.array(rows[at:at + 10_000]))
                        yield pa.RecordBatch.from_arrays([pa.array(buckets[at:at + 10_000]), *part.columns],
                                                         ["bucket", *part.schema.names])
        return run

    kind = points.schema["vector"].dataType.simpleString()
    fields = f"bucket long, id long, vector {kind}"
    filed = _blocks(points.select("id", "vector").mapInArrow(hashed(False), fields), "point")
    visits = _blocks(wanted.select("id", "vector").mapInArrow(hashed(True), fields), "query")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for ids, own, others, theirs in zip(*(batch.column(c) for c in (
                    "query_ids", "query_vectors", "point_ids", "point_vectors"))):
                query, point = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, others))
                a, b = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, size) for x in (own, theirs))
                scores, found = _best(a @ b.T, point, k + 1)
                held.append((np.repeat(query, scores.shape[1]), found.ravel(), scores.ravel()))
                n += scores.size
                if n > HELD:
                    held = [_merged(held, k + 1)]
                    n = len(held[0][0])
                    if n > HELD // 2:  # many different queries
                        yield from _batches(held[0])
                        held, n = [], 0
        if held:
            yield from _batches(_merged(held, k + 1))

    # A query is repeated for every bucket it visits, which Spark's size estimate does not know: never broadcast these.
    met = visits.hint("merge").join(filed.hint("merge"), "bucket").mapInArrow(compare, "query long, id long, score double")
    # The same neighbour can come from several tables.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = met.repartition("query").groupBy("query", "id").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    every = best.join(points.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    lists = every.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("near"))
    own = asked.hint("merge").join(wanted.withColumnRenamed("id", "query").hint("merge"), "vector").select(F.col("id").alias("query_id"), "query")
    ranked = own.join(lists, "query").select(
        "query_id", F.posexplode(F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col),
                         (-F.col("col.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_parquet(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
