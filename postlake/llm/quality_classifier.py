"""Document quality by pairwise ranking.

A document's score is a weighted sum of features of its whole text.  The
weights come from preference pairs of a good and a bad document: the
probability that the good one wins is the logistic function of the score
difference (Bradley-Terry).  Every labelled document outside the held-out third
takes part: they are dealt into blocks, and within a block each good document is
compared with each bad one.  Tasks add up the sums of their blocks.  The threshold is
the quantile of all training scores at the share of bad documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.llm.common import chunks, held_out, labelled_ids, plain_names, read_parquet, text_bytes, word_hashes
from postlake.session import saved

# Labelled documents that are compared with each other, about.
BLOCK = 2000

_KINDS = np.zeros(256, np.uint8)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"#$%&*<>=+~^@_{}[]\\", b"!?",
                             b".,;:'\"()-/", b"\n"), 1):
    _KINDS[list(_chars)] = _k
N_KINDS = 8


def text_features(text: pa.Array) -> np.ndarray:
    """One row for each text: shares of kinds of characters, word lengths and repetition."""
    data, bounds = text_bytes(text)
    kinds = _KINDS[data]
    words, sizes, at = word_hashes(data, bounds)
    out = np.zeros((len(text), N_KINDS + 6))
    for i in range(len(text)):
        own, long = words[at[i]:at[i + 1]], sizes[at[i]:at[i + 1]]
        n, size = len(own), bounds[i + 1] - bounds[i]
        if not n:
            out[i, -1] = 1
            continue
        share = np.bincount(kinds[bounds[i]:bounds[i + 1]], minlength=N_KINDS) / size
        out[i, 1:N_KINDS] = np.sqrt(share[1:])
        out[i, N_KINDS:-1] = (np.log1p(n) / 10, min(long.mean(), 30) / 10, np.sqrt((own[1:] == own[:-1]).sum() / n),
                              len(np.unique(own)) / n, min(long.std(), 30) / 10)
    return out


class Ranking:
    """Feature weights and the threshold on the score."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray):
        self.centre, self.scale = centre, scale
        self.weights, self.cut, self.unit = np.zeros(len(centre)), -1.0, 1.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.raw(features) - self.cut) / self.unit, -30, 30)))


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> DataFrame:
    """Features ``x`` and ``label`` of all labelled documents outside the held-out third, each different text once.

    Features are taken before the labels are joined, so that no text is shuffled."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            x = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_h"),
                                              pa.array([r.tobytes() for r in x], pa.binary())], ["_id", "_h", "x"])

    texts = docs.where(~held_out(id_col)).select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_h"),
                                                 F.col(text_col).alias("text"))
    rows = texts.mapInArrow(features, T.StructType([*texts.schema.fields[:2], T.StructField("x", T.BinaryType())]))
    return rows.join(labelled_ids(labels, label, id_col=id_col), "_id").groupBy("_h").agg(
        F.min_by(F.struct("x", "_label"), "_id").alias("_r")).select("_h", "_r.x", F.col("_r._label").alias("label"))


def _matrix(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows).reshape(-1, N_KINDS + 6)


def _blocks(rows: DataFrame) -> DataFrame:
    """One row for each block of documents: the features of the good and of the bad ones."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("_h")
        good = table["label"].to_numpy() == 1
        return pa.table({"good": pa.array([b"".join(table["x"].filter(pa.array(good)).to_pylist())], pa.binary()),
                         "bad": pa.array([b"".join(table["x"].filter(pa.array(~good)).to_pylist())], pa.binary())})

    number = -(-max(rows.count(), 1) // BLOCK)
    return rows.groupBy(F.pmod("_h", F.lit(number)).alias("_block")).applyInArrow(pack, "good binary, bad binary")


def _added(blocks: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``sums(good, bad)`` over all blocks; each task sends one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for good, bad in zip(batch["good"].to_pylist(), batch["bad"].to_pylist()):
                total = total + sums(_matrix(good), _matrix(bad))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return np.sum([np.frombuffer(r.total) for r in blocks.mapInArrow(run, "total binary").toLocalIterator()], axis=0)


def _threshold(scores: DataFrame, below: int, n: int) -> float:
    """The middle between the ``below`` lowest of ``n`` scores and the others."""
    margin = 1e-3 + 2 / n
    low, high = scores.agg(F.percentile_approx(
        "score", [max(0.0, below / n - margin), min(1.0, below / n + margin)], 10_000)).first()[0]
    before = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").toArrow()
    values, upto = near["score"].to_numpy(), before + np.cumsum(near["count"].to_numpy())
    return float(values[np.searchsorted(upto, [below, below + 1])].mean())


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
        text_col: str = "text") -> Ranking | None:
    """Learn from all labelled documents outside the held-out third; None without any."""
    blocks = saved(_blocks(saved(labelled_features(docs, labels, label, id_col, text_col), "quality-features")),
                   "quality-blocks")
    size = N_KINDS + 6

    def moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        x = np.concatenate([good, bad])
        return np.concatenate([[len(good), len(bad), len(good) * len(bad)], x.sum(axis=0), (x * x).sum(axis=0)])

    found = _added(blocks, moments)
    if not np.ndim(found):
        return None
    (high, low, pairs), n = found[:3], found[0] + found[1]
    centre = found[3:3 + size] / n
    model = Ranking(centre, np.sqrt(np.maximum(found[3 + size:] / n - centre**2, 0)) + 1e-6)
    if not pairs:  # nothing to rank: everything is as most labels say
        model.cut = -1.0 if high >= low else 1.0
        return model

    def slopes(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        x, y = (good - model.centre) / model.scale, (bad - model.centre) / model.scale
        p = 1 / (1 + np.exp(np.clip((x @ model.weights)[:, None] - y @ model.weights, -30, 30)))
        q = p * (1 - p)
        cross = x.T @ q @ y
        curve = (x.T * q.sum(axis=1)) @ x + (y.T * q.sum(axis=0)) @ y - cross - cross.T
        return np.concatenate([p.sum(axis=1) @ x - p.sum(axis=0) @ y, curve.ravel()])

    for _ in range(30):  # Newton steps on the logistic loss of the score differences
        total = _added(blocks, slopes) / pairs
        step = np.linalg.solve(total[size:].reshape(size, size) + 1e-3 * np.eye(size), total[:size] - 1e-3 * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch["good"].to_pylist() + batch["bad"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(x)))], ["score"])

    scores = saved(blocks.mapInArrow(score, "score double"), "quality-scores")
    model.cut = _threshold(scores, int(low), int(n))
    model.unit = scores.agg(F.stddev_pop("score")).first()[0] / 4 + 1e-9
    return model


def score_quality(docs: DataFrame, model: Ranking | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1 and at least 0.5 above the threshold.

    Null and empty texts get the score of a text without words.  Without a model
    every score is 0.5.  A column named ``quality_score`` is replaced."""
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            text = batch.column(batch.schema.get_field_index(text_col))
            score = model.score(text_features(text)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def good_rows(docs: DataFrame, model: Ranking | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is not below the threshold, with their own columns unchanged."""
    names = plain_names(docs)
    scored = score_quality(docs.toDF(*names.values()), model, names[text_col])
    return scored.where("quality_score >= 0.5").select(*names.values()).toDF(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit(docs, read_parquet(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
