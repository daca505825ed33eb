"""Language identification by the nearest centroid.

A text is a vector of byte n-gram frequencies weighted by how few training texts have
them.  Each language has several centroids, found by clustering its training texts, so
that different kinds of text of one language need not share a centre.  The
nearest centroid by cosine gives the language; a text farther from it than the training texts
of its language were is flagged as rejected."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import chunks, held_out, read_parquet

SLOTS = 4096
CENTROIDS = 4
# The classifier is fitted on at most this many texts of each language.
TEXTS_PER_LANGUAGE = 400
# Parts of a language that are ranked apart when these texts are chosen.
PARTS = 32
UNKNOWN = "und"

_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[:128] = 32
_CLASS[97:123] = np.arange(97, 123)


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 2- and 3-byte sequences of a text; everything but letters counts as space."""
    codes = _CLASS[np.frombuffer(text.lower().encode(), np.uint8)]
    total = np.zeros(SLOTS)
    for at in range(0, len(codes), 1 << 20):
        part = codes[max(0, at - 2):at + (1 << 20)]
        two = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(5) + part[2:] * np.uint32(0xC2B2AE35)
        total += np.bincount(np.concatenate([two, three]) >> np.uint32(20), minlength=SLOTS)
    return total


def has_letters(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


class Centroids:
    """Languages, weights of the n-grams, centroids and the least cosine of each language."""

    def __init__(self, counts: np.ndarray, langs: list[str]):
        langs = np.array(langs)
        self.names = sorted(set(langs.tolist()))
        self.weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
        vectors = self.vectors(counts)
        self.centres, self.owner, self.least = [], [], []
        for k, name in enumerate(self.names):
            own = vectors[langs == name]
            centres = own[np.random.default_rng(k).permutation(len(own))[:CENTROIDS]]
            for _ in range(20):
                nearest = (own @ centres.T).argmax(axis=1)
                centres = np.array([_unit(own[nearest == c].sum(axis=0)) if (nearest == c).any() else centres[c]
                                    for c in range(len(centres))])
            self.centres += list(centres)
            self.owner += [k] * len(centres)
            self.least.append(float(np.quantile((own @ centres.T).max(axis=1), 0.01)))
        self.centres = np.array(self.centres)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weight)

    def predict(self, counts: np.ndarray) -> tuple[str, float, bool]:
        cosines = self.centres @ self.vectors(counts)
        best = int(cosines.argmax())
        score = float(np.clip(cosines[best], 0, 1))
        return self.names[self.owner[best]], score, score < self.least[self.owner[best]]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        most: int = TEXTS_PER_LANGUAGE) -> Centroids | None:
    """Learn from at most ``most`` documents of each language, a fixed random
    choice without the held-out third; None if there are none."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(id_col))
    ids = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).withColumn(
        "_part", F.pmod(F.hash("_id"), F.lit(PARTS)))
    # The first of every part, then the first of those: a frequent language is not ranked in one task.
    for keys in (["_lang", "_part"], ["_lang"]):
        turn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("_id"), "_id"))
        ids = ids.withColumn("_turn", turn).where(F.col("_turn") <= most)
    ids = ids.select("_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            counts = [ngram_counts(t).astype(np.float32).tobytes() if has_letters(t) else None
                      for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    texts = known.join(F.broadcast(ids), F.col(id_col) == F.col("_id")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = texts.mapInArrow(count, "lang string, counts binary").where("counts is not null").toArrow()
    if not rows.num_rows:
        return None
    return Centroids(np.array([np.frombuffer(x, np.float32) for x in rows["counts"].to_pylist()], np.float64),
                     rows["lang"].to_pylist())


def identify(docs: DataFrame, model: Centroids | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` (cosine to the
    nearest centroid) and ``rejected``.

    A text that is null or has no letters is ``und`` with score 0 and
    rejected, and so is every text if there was nothing to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [model.predict(ngram_counts(t)) if model and has_letters(t) else (UNKNOWN, 0.0, True)
                     for t in batch.column("text").to_pylist()]
            names, scores, rejected = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names), pa.array(scores), pa.array(rejected)],
                                             ["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, "
                                "rejected boolean").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents with a known one."""
    docs = read_parquet(spark, folder, "documents")
    return identify(docs, fit(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
