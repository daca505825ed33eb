"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes.  Where tokens of both end
together, the text falls into groups that correspond to each other.  Each text is
first tokenised whole; shared ends before a token that opens with a space then cut it into windows,
mostly of one word.  The same windows come again and again: each is aligned once and looked up by its ids.

A linked pair ends at the same byte, so one token's bytes end with the other's.  The
vocabularies alone therefore bound the number of different pairs (a token
has no more endings than bytes), whatever the size of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import chunks, mix, read_parquet
from postlake.llm.vocabularies import byte_tokens, piece_tokens, sizes, vocabulary_folder
from postlake.session import saved

# Texts that are aligned together; the more, the more windows are alike.
TEXT_BYTES = 2 << 20


@cache
def possible_pairs(folder: str) -> np.ndarray:
    """All pairs of ids whose bytes can end together, as ``first << 32 | second``, ascending."""
    first, second = byte_tokens(folder).bytes, piece_tokens(folder).bytes
    found = set()
    for ones, others, swap in ((first, second, False), (second, first, True)):
        known: dict[bytes, list[int]] = {}
        for j, token in enumerate(others):
            known.setdefault(token, []).append(j)
        for i, token in enumerate(ones):
            for start in range(len(token)):
                for j in known.get(token[start:], ()):
                    found.add(j << 32 | i if swap else i << 32 | j)
    return np.array(sorted(found), np.int64)


class Aligner:
    """Aligns batches of texts.  Windows with the same ids are aligned once in a batch."""

    def __init__(self, folder: str):
        self.sides = byte_tokens(folder), piece_tokens(folder)
        self.pairs = possible_pairs(folder)
        self.sizes = [sizes(side.bytes) for side in self.sides]
        self.opens = [np.array([b[:1] == b" " for b in side.bytes]) for side in self.sides]
        self.digits = pa.array([str(i) for i in range(max(map(len, self.sizes)))])

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """Tokens of both sides, digest of the groups and linked pairs of each
        text; zeros where either side does not cover the text exactly."""
        out = [(0, 0, "", b"")] * len(texts)
        first, second = self.sides
        tokens, kept = ([], []), []
        for k, (text, b) in enumerate(zip(texts, second.ids(texts))):
            a, whole = first.ids(" " + text), f" {text}".encode("utf-8", "surrogatepass")
            if text and b"".join(map(first.bytes.__getitem__, a)) == whole == b"".join(
                    map(second.bytes.__getitem__, b)):
                kept.append(k)
                tokens[0].append(a)
                tokens[1].append(b)
        if not kept:
            return out
        # The texts' bytes one after another: both sides also end together at the end of every text.
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in tokens]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip(tokens, counts)]
        _, *ends = np.intersect1d(*(np.cumsum(size[x]) for size, x in zip(self.sizes, ids)), assume_unique=True,
                                  return_indices=True)
        opens = [np.append(flags[x[1:]], True)[end] for flags, x, end in zip(self.opens, ids, ends)]
        ends = [end + 1 for end in ends]
        cut = np.flatnonzero(opens[0] & opens[1]) + 1  # groups before the end of each window
        groups = np.append(0, cut[:-1]), cut
        windows = [(np.append(0, end)[groups[0]], end[cut - 1]) for end in ends]
        chosen, same = _alike(ids, windows)
        own, bounds = _spans(groups[0][chosen], groups[1][chosen])
        texts_of, links = self._groups(ids, [(np.append(0, end)[own], end[own]) for end in ends], bounds)
        last = np.searchsorted(windows[0][1], np.cumsum(counts[0])) + 1  # windows before the end of each text
        starts = np.append(0, last[:-1])
        every, linked = _spans(bounds[same], bounds[same + 1])
        links, linked = links[every].tobytes(), 4 * linked
        for k, a, b, start, end in zip(kept, *counts, starts.tolist(), last.tolist()):
            digest = sha256(";".join(map(texts_of.__getitem__, same[start:end].tolist())).encode()).hexdigest()
            out[k] = int(a), int(b), digest, links[linked[start]:linked[end]]
        return out

    def _groups(self, ids: list[np.ndarray], groups: list[tuple], windows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Text of every window and the pair numbers of its groups, for groups given by their token ranges."""
        joined = []
        for own, (start, end) in zip(ids, groups):
            places, bounds = _spans(start, end)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.digits.take(pa.array(own[places])))
            joined.append(pc.binary_join(lists, ","))
        texts = pc.binary_join(pa.ListArray.from_arrays(
            pa.array(windows, pa.int32()), pc.binary_join_element_wise(*joined, "|")), ";")
        last = [own[end - 1] for own, (_, end) in zip(ids, groups)]
        return texts.to_pylist(), np.searchsorted(self.pairs, last[0] << 32 | last[1]).astype("<i4")


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the given ranges one after another, and where each range begins among them."""
    bounds = np.append(0, np.cumsum(end - start))
    return np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start), bounds


def _alike(ids: list[np.ndarray], windows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """One window of each kind, and the kind of every window.  Windows are
    sorted by a hash of their ids and then compared with the one chosen."""
    n = len(windows[0][0])
    key, places = np.zeros(n, np.uint64), []
    for side, (own, (start, end)) in enumerate(zip(ids, windows)):
        of = np.repeat(np.arange(n), end - start)
        place = np.arange(len(own)) - start[of]
        key = mix(key + np.add.reduceat(mix((own << 32 | place << 1 | side).astype(np.uint64)), start))
        places.append((of, place))
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    chosen = first[same]
    for own, (start, end), (of, place) in zip(ids, windows, places):
        if not (np.array_equal((end - start)[chosen], end - start) and np.array_equal(own[start[chosen[of]] + place], own)):
            return np.arange(n), np.arange(n)  # different windows with one hash
    return first, same


@cache
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def align_tokens(docs: DataFrame, vocabularies: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` and ``links``, the places of the linked pairs
    in :func:`possible_pairs` (little-endian 32-bit).

    The digest is that of ``a1,a2|b1;a3|b2,b3``, the ids of all groups in order.  A
    text that is null, empty or changed by a tokenizer has no tokens: zeros and an
    empty digest.  Repeated rows are aligned one by one; very long texts take memory in proportion to their length."""
    folder = vocabulary_folder(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(folder)
        for batch in chunks(batches, "text", TEXT_BYTES):
            n_a, n_b, digest, links = zip(*own.align([t or "" for t in batch.column("text").to_pylist()]))
            n = pa.array([len(x) // 4 for x in links], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), n, n, pa.array(digest),
                 pa.array(links, pa.binary())], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                           "groups_sha256 string, links binary").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame, vocabularies: str | None = None) -> np.ndarray:
    """How often each possible pair is linked in all texts."""
    folder = vocabulary_folder(vocabularies)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(possible_pairs(folder)), np.int64)
        for batch in chunks(batches, "links"):
            total += np.bincount(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i4"), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["pair", "n"])

    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most one row for each possible pair, a few hundred thousand.
    rows, counts = counted.toArrow(), np.zeros(len(possible_pairs(folder)), np.int64)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts


def with_link_strength(aligned: DataFrame, counts: np.ndarray, vocabularies: str | None = None) -> DataFrame:
    """``aligned`` without ``links``, with ``n_best``, its links that no other
    pair of the same second id outnumbers in all texts, and ``count_sum``, the counts of all its links."""
    second = possible_pairs(vocabulary_folder(vocabularies)) & 0xFFFFFFFF
    most = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(most, second, counts)
    best = counts == most[second]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "links"):
            links = [np.frombuffer(x, "<i4") for x in batch.column("links").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[c for c, name in zip(batch.columns, batch.schema.names) if name != "links"],
                 pa.array([int(best[x].sum()) for x in links], pa.int64()),
                 pa.array([int(counts[x].sum()) for x in links], pa.int64())],
                [*[name for name in batch.schema.names if name != "links"], "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(add, f"{fields}, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its pieces, and
    how usual its links are in the whole corpus."""
    aligned = saved(align_tokens(read_parquet(spark, folder, "documents")), "aligned-tokens")
    return with_link_strength(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
