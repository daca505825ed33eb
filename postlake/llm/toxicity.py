"""Toxicity of documents, with disguised words restored first.

Insults are often written with digits for letters, with letters apart or
repeated.  Such tokens are noisy copies of words: every character has a few readings, a
gap between tokens may lie within a word, and the most probable path through
them under a character language model of the whole corpus gives the restored words.  A document is then scored by the restored words
and their beginnings that mark toxic documents among the labelled ones."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import chunks, held_out, labelled_ids, read_parquet, text_bytes, with_labels

# The scorer is fitted on at most this many labelled documents.
LABELLED = 8_000
BUCKETS = 1 << 22
# Evidence (occurrences times log lift) that a mark needs, so that rare words do not become marks by chance.
EVIDENCE = 12.0
REMEMBERED = 300_000
TOXIC = 0.7

# Letters that digits and symbols stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
# Costs of reading a symbol as a letter, of dropping a repeated letter or a symbol, and of joining two tokens of several letters.
SWAPPED, DROPPED, JOINED = 1.0, 2.5, 4.0
# The letter after ORDER - 1 others is predicted; contexts seen less often than about PRIOR times lean on shorter ones.
ORDER, PRIOR = 4, 5
STATES = 27 ** (ORDER - 1)
# Between tokens of at most so many characters any gap may lie within a word; elsewhere the letters around it must suggest that.
SHORT = 3
# Tokens that may be written otherwise than the word: a symbol that stands for a letter, or a doubled letter.
DISGUISED = re.compile(rf"[{re.escape(''.join(READINGS))}]|(.)\1")
_CODES = np.zeros(256, np.int32)
_CODES[65:91] = _CODES[97:123] = np.arange(1, 27)
# Where a character of a token has more than one reading: no letter, or a repeated one.
_OPEN = re.compile(r"[^a-z]|(?<=([a-z]))\1")
_SYMBOL = re.compile(f"[{re.escape(''.join(READINGS))}]")
_DOUBLED = re.compile(r"(.)(?=\1)")
_FIRST_READINGS = _CODES.copy()
_FIRST_READINGS[[ord(ch) for ch in READINGS]] = [ord(letters[0]) - 96 for letters in READINGS.values()]


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probabilities of a letter after the ones before it (0: no letter), counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES * 27, np.int64)
        for batch in chunks(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            codes = np.insert(_CODES[data], bounds[1:], 0)  # a text's letters do not go on in the next one
            if len(codes) >= ORDER:
                n = len(codes) - ORDER + 1
                run = codes[:n].copy()
                for i in range(1, ORDER):
                    run = run * 27 + codes[i:n + i]
                np.add.at(total, run, 1)
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), 100_000):
            own = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["run", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "run long, n long").groupBy("run").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(STATES * 27, np.float32)
    counts[rows["run"].to_numpy()] = rows["n"].to_numpy()
    shares = np.full((1, 27), 1 / 27, np.float32)
    for n in range(1, ORDER + 1):
        own = counts.reshape(-1, 27**n).sum(axis=0).reshape(-1, 27)
        shares = (own + PRIOR * (np.tile(shares, (27, 1)) if n > 1 else shares)) / (own.sum(axis=1, keepdims=True) + PRIOR)
    return np.log(shares).ravel()


def restore(tokens: str, model: np.ndarray) -> str:
    """The most probable words behind tokens in lower case with single spaces
    between them.  Every space may end a word or lie within one."""
    table = memoryview(model)
    paths: dict[int, tuple] = {0: (0.0, None)}  # by the last letters: score and linked characters
    at = -1
    while (at := at + 1) < len(tokens):
        if len(paths) == 1:  # nothing to choose until the next character with several readings
            found = _OPEN.search(tokens, at)
            end = found.start() if found else len(tokens)
            if end > at:
                (state, (score, text)), = paths.items()
                for ch in tokens[max(at, end - ORDER + 1):end]:
                    state = (state * 27 + ord(ch) - 96) % STATES
                paths = {state: (score, (text, tokens[at:end]))}
                if not found:
                    break
                at = end
        ch = tokens[at]
        after: dict[int, tuple] = {}
        if "a" <= ch <= "z" and (not at or ch != tokens[at - 1]):  # only one reading
            code = ord(ch) - 96
            for state, (score, text) in paths.items():
                run = state * 27 + code
                score += table[run]
                run %= STATES
                if run not in after or score > after[run][0]:
                    after[run] = score, (text, ch)
            paths = after
            continue

        def offer(state: int, score: float, text: tuple | None) -> None:
            if state not in after or score > after[state][0]:
                after[state] = (score, text)

        if ch == " ":
            alone = tokens[at - 2:at - 1] in ("", " ") or tokens[at + 2:at + 3] in ("", " ")
            for state, (score, text) in paths.items():
                offer(state * 27 % STATES, score + table[state * 27], (text, ch))
                offer(state, score - JOINED * (not alone), text)
            paths = after
            continue
        plain = "a" <= ch <= "z"
        letters = [(x, ord(x) - 96, SWAPPED * (x != ch)) for x in READINGS.get(ch, "") + ch * plain]
        spare = at and ch == tokens[at - 1] or letters and not plain and not ch.isdigit()
        for state, (score, text) in paths.items():
            for x, code, cost in letters:
                run = state * 27 + code
                offer(run % STATES, score + table[run] - cost, (text, x))
            if not letters:  # other letters stay, separators go
                offer(0, score, (text, ch)) if ch.isalpha() else offer(state, score, text)
            elif spare:
                offer(state, score - DROPPED, text)
        paths = after
    text, found = max(((score + table[state * 27], text) for state, (score, text) in paths.items()), key=lambda x: x[0])[1], []
    while text:
        text, ch = text
        found.append(ch)
    return "".join(reversed(found))


class Marks(dict):
    """The marks of words, or of runs of tokens with spaces between, looked up as written in lower case."""

    def __init__(self, model: np.ndarray, chosen: dict[int, int] | None = None):
        self.model, self.chosen = model, chosen

    def __missing__(self, word: str) -> tuple[int, ...]:
        bare = word.strip(string.punctuation)
        forms = {bare} if " " not in word and not bare.isdigit() else set()
        if (not bare.isalpha() or DISGUISED.search(word)) and not self._harmless(word, bare):
            forms.update(restore(word, self.model).split())
        found = tuple(self._marks(forms))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def _marks(self, forms: set[str]) -> set[int]:
        found = {zlib.crc32(x.encode()) % BUCKETS for form in forms if form for x in (
            form[:4] + "*", form[:5] + "*", form[:6] + "*", form)}
        return found if self.chosen is None else {self.chosen[x] for x in found if x in self.chosen}

    def _harmless(self, word: str, bare: str) -> bool:
        """Whether a word whose only disguise is one doubled letter has no mark with or without it,
        so that it need not be restored."""
        if self.chosen is None or not bare.isalpha() or _SYMBOL.search(word):
            return False
        doubled = [m.end() for m in _DOUBLED.finditer(bare)]
        return len(doubled) == 1 and not self._marks({bare, bare[:doubled[0]] + bare[doubled[0] + 1:]})

    def runs(self, words: list[str]) -> set[str]:
        """Runs of tokens whose gaps may lie within words."""
        if len(words) < 2:
            return set()
        data = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8)
        gaps, codes = np.flatnonzero(data == 32), _FIRST_READINGS[data]
        size = np.diff(np.cumsum(data & 0xC0 != 0x80)[gaps]) - 1
        read = np.cumsum(codes > 0)[gaps]  # letters before each gap
        letters = np.concatenate([np.zeros(ORDER, codes.dtype), codes[codes > 0], np.zeros(ORDER, codes.dtype)])
        start, at, end = read[:-2], read[1:-1], read[2:]
        last = first = np.zeros(len(at), np.int64)
        for k in range(ORDER - 1):
            back = at - ORDER + 1 + k
            last = last * 27 + letters[back + ORDER] * (back >= start)
            first = first * 27 + letters[at + k + ORDER] * (at + k < end)
        short = size <= SHORT
        apart = last * 27
        gain, together, apart = -self.model[apart] - JOINED, last, apart % STATES
        for k in range(ORDER - 2, -1, -1):
            code = first // 27**k % 27
            together, apart = together * 27 + code, apart * 27 + code
            gain += self.model[together] - self.model[apart]
            together, apart = together % STATES, apart % STATES
        doubtful = short[:-1] & short[1:] | (gain > 0)
        edges = np.flatnonzero(np.diff(doubtful, prepend=False, append=False))
        return {" ".join(words[a:b + 1]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())}

    def of_text(self, text: str | None) -> set[int]:
        """The marks of all words of a text, as written and as restored."""
        return {m for w in words_of(text) | self.runs((text or "").lower().split()) for m in self[w]}


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case; four or more single letters in a row are one word."""
    words = (text or "").lower().split()
    single = np.fromiter(map(len, words), np.int64, len(words)) == 1
    found = set(words)
    if single.sum() > 3:
        edges = np.flatnonzero(np.diff(single, prepend=False, append=False))
        found.update("".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2]) if b - a > 3)
    return found


class Scorer:
    """Chosen marks and their weights in a logistic model."""

    def __init__(self, letters: np.ndarray, marks: list[np.ndarray], toxic: np.ndarray):
        self.letters, n = letters, len(marks)
        base = (toxic.sum() + 0.5) / (n + 1)
        bad = np.bincount(np.concatenate([m for m, t in zip(marks, toxic) if t] or [[0]]).astype(int), minlength=BUCKETS)
        fine = np.bincount(np.concatenate([m for m, t in zip(marks, toxic) if not t] or [[0]]).astype(int), minlength=BUCKETS)
        seen = np.flatnonzero(bad > 2)
        evidence = bad[seen] * np.log(bad[seen] / (bad[seen] + fine[seen] + 0.1) / base)
        best = seen[evidence > EVIDENCE]
        self.chosen = {int(m): k for k, m in enumerate(best)}
        x = np.zeros((n, len(best) + 1))
        x[:, -1] = 1
        for i, own in enumerate(marks):
            x[i, [self.chosen[m] for m in own.tolist() if m in self.chosen]] = 1
        self.weights = np.zeros(x.shape[1])
        keep = np.full(x.shape[1], 0.05)
        for _ in range(12):  # Newton steps on the logistic loss
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
            self.weights += np.linalg.solve(curve, x.T @ (toxic - p) - keep * self.weights)

    def score(self, marks: set[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[[*marks, -1]].sum(), -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
        text_col: str = "text") -> Scorer:
    """Learn from a bounded sample of the labelled documents outside the held-out third.
    Without any, every document scores 0.5."""
    letters = letter_model(docs, text_col)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Marks(letters)
        for batch in chunks(batches, "text"):
            found = [np.array(sorted(known.of_text(t)), np.int32).tobytes()
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "marks"])

    rows = with_labels(docs, labelled_ids(labels, label, LABELLED, id_col), id_col, text_col).select(
        "text", "label").mapInArrow(mark, "label int, marks binary").toArrow()
    return Scorer(letters, [np.frombuffer(x, np.int32) for x in rows["marks"].to_pylist()],
                  (rows["label"].to_numpy() == 1).astype(float))


def score_toxicity(docs: DataFrame, model: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``score`` from 0 to 1.
    Null and empty texts have no marks, which gives the lowest evidence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Marks(model.letters, model.chosen)
        for batch in chunks(batches, "text"):
            scores = [model.score(known.of_text(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed(
        "id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_parquet(spark, folder, "documents")
    scored = score_toxicity(docs, fit(docs, read_parquet(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
