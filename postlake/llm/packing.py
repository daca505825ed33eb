"""Packing token sequences into training windows of a fixed length.

Texts are tokenized and cut into pieces no longer than a window.  The pieces
are dealt at random into blocks, and a grouping genetic algorithm packs each
block: a child takes whole well-filled windows of both parents, pieces that
came twice are removed, and pieces left over go where they fit best.  Several
islands evolve each block apart and pass their best packing on to the next
island between epochs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import chunks, read_parquet
from postlake.llm.vocabularies import byte_tokens, vocabulary_folder
from postlake.session import saved

WINDOW = 2048
END = np.array([0], "<u4").tobytes()
# Pieces that are packed together; the last window of a block is the only one that lacks pieces to fill it.
BLOCK_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 12, 6
# Pieces of a window, its largest ones, that loose pieces may replace.
LARGEST = 8


def tokenized_pieces(docs: DataFrame, vocabularies: str, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """Pieces of all documents: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids`` (little-endian 32-bit) and ``slot``, a random number.

    A document is its tokens and an end mark, id 0; a null text has the end mark only.  Strings of
    special tokens give the special id.  Repeated rows are cut one by one; a text is held whole, so memory follows the longest.  One longer than a
    window is cut so that all pieces but the first fill a window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.random.default_rng(TaskContext.get().partitionId())
        tokens = byte_tokens(vocabularies)
        for batch in chunks(batches, "text", 1 << 20):
            rows = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.array(text or "", plain=False).tobytes() + END
                n = len(ids) // 4
                ends = range((n - 1) % window + 1, n + 1, window)
                for k, end in enumerate(ends):
                    start = ends[k - 1] if k else 0
                    rows.append((i, k, start, end - start, ids[4 * start:4 * end]))
            columns = list(zip(*rows))
            kinds = (batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)] + [pa.array(slots.integers(0, 2**62, len(rows)))],
                ["id", "piece", "start", "length", "ids", "slot"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary, slot long"
                           ).withColumnRenamed("id", id_col)


def best_fit(sizes: np.ndarray, items: list[int], bins: list[list[int]], window: int) -> list[list[int]]:
    """Put ``items``, largest first, where the least room is left; open new windows as needed."""
    rooms: list[list[int]] = [[] for _ in range(window + 1)]
    open_rooms = 0
    for k, b in enumerate(bins):
        room = window - sum(int(sizes[i]) for i in b)
        rooms[room].append(k)
        open_rooms |= 1 << room
    for i in sorted(items, key=lambda x: -sizes[x]):
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            bins[k].append(i)
        else:
            room, k = window, len(bins)
            bins.append([i])
        rooms[room - size].append(k)
        open_rooms |= 1 << (room - size)
    return bins


def _fitness(sizes: np.ndarray, bins: list[list[int]], window: int) -> float:
    """Fewer windows are better; of as many, those with fuller windows."""
    return -len(bins) + sum((sum(int(sizes[i]) for i in b) / window) ** 2 for b in bins) / (len(bins) + 1)


def exchange(sizes: np.ndarray, bins: list[list[int]], loose: list[int], window: int) -> list[int]:
    """Let one or two loose pieces take the place of one or two smaller ones
    wherever that fills a window better, until nothing improves.  Returns the pieces that are loose then."""
    loose = sorted(loose, key=lambda i: sizes[i])
    better = bool(loose)
    while better:
        better = False
        for b in bins:
            room = window - int(sizes[b].sum())
            if not room or not loose:
                continue
            own = sizes[loose]
            gain, out, into = 0, (), ()
            large = sorted(b, key=lambda i: -sizes[i])[:LARGEST]
            for leave in [(), *combinations(large, 1), *combinations(large, 2)]:
                least = int(sizes[list(leave)].sum()) if leave else 0
                most = least + room
                one = int(np.searchsorted(own, most, side="right")) - 1
                if one >= 0 and own[one] - least > gain:
                    gain, out, into = int(own[one]) - least, leave, (one,)
                # The largest partner of every loose piece that still fits beside it.
                partner = np.searchsorted(own, most - own, side="right") - 1
                partner = np.minimum(partner, np.arange(len(own)) - 1)
                total = np.where(partner >= 0, own + own[partner], 0)
                two = int(total.argmax())
                if total[two] - least > gain:
                    gain, out, into = int(total[two]) - least, leave, (int(partner[two]), two)
            if gain:
                better = True
                b[:] = [i for i in b if i not in out] + [loose[k] for k in into]
                loose = sorted([x for k, x in enumerate(loose) if k not in into] + list(out), key=lambda i: sizes[i])
    return loose


def _child(sizes: np.ndarray, one: list[list[int]], two: list[list[int]], window: int, rng) -> list[list[int]]:
    """Well-filled windows of one parent, those of the other that share no
    piece with them, and best fit for the displaced pieces."""
    def fill(b: list[int]) -> int:
        return sum(int(sizes[i]) for i in b)

    order = sorted(one, key=fill, reverse=True)
    taken = [list(b) for b in order[:int(rng.integers(len(order) // 4, 3 * len(order) // 4 + 1))]]
    used = {i for b in taken for i in b}
    for b in sorted(two, key=fill, reverse=True):
        if fill(b) > 0.98 * window and used.isdisjoint(b):
            taken.append(list(b))
            used.update(b)
    rest = exchange(sizes, taken, [i for i in range(len(sizes)) if i not in used], window)
    return best_fit(sizes, rest, taken, window)


def evolve(sizes: np.ndarray, seeds: list[list[list[int]]], window: int, rng) -> list[list[int]]:
    """The best packing found.  It ends at the least possible number of windows, or
    when as many children in a row as GENERATIONS need no fewer windows."""
    least = -(-int(sizes.sum()) // window)
    people = [*seeds, best_fit(sizes, range(len(sizes)), [], window)]
    while len(people) < POPULATION and len(people[-1]) > least:
        early = rng.permutation(len(sizes))[:len(sizes) // 8].tolist()
        start = best_fit(sizes, early, [], window)
        people.append(best_fit(sizes, list(set(range(len(sizes))) - set(early)), start, window))
    scored = sorted(((_fitness(sizes, p, window), k, p) for k, p in enumerate(people)), reverse=True)
    born = idle = 0
    while idle < GENERATIONS and len(scored[0][2]) > least and len(scored) > 1:
        a, b = rng.choice(len(scored), 2, replace=False)
        child = _child(sizes, scored[a][2], scored[b][2], window, rng)
        fitness, born = _fitness(sizes, child, window), born + 1
        idle = 0 if len(child) < len(scored[0][2]) else idle + 1
        scored = sorted([*scored, (fitness, POPULATION + born, child)], reverse=True)[:POPULATION]
    return scored[0][2]


def pack(pieces: DataFrame, window: int = WINDOW, order: tuple[str, ...] = ("slot",)) -> DataFrame:
    """``pieces`` (with ``length`` and ``slot``) and their ``sequence_id`` and
    gapless ``offset`` there.  Lengths are from 1 to ``window``."""
    pieces = saved(pieces, "pieces")
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    placed = pieces.withColumn("block", F.pmod("slot", F.lit(blocks)))
    sizes = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("sizes"))
    islands = sizes.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "sizes",
                           F.array().cast("array<int>").alias("elite"), F.array().cast("array<int>").alias("guest"))
    kind = "block long, island int, sizes array<int>, elite array<int>, n int"

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    length = np.array(row["sizes"], np.int64)
                    seeds = []
                    for packing in (row["elite"], row["guest"]):
                        if packing:
                            bins = [[] for _ in range(max(packing) + 1)]
                            for i, b in enumerate(packing):
                                bins[b].append(i)
                            seeds.append(bins)
                    best = evolve(length, seeds, window, np.random.default_rng([number, row["block"], row["island"]]))
                    where = np.zeros(len(length), np.int32)
                    for k, b in enumerate(best):
                        where[b] = k
                    out.append((row["block"], row["island"], row["sizes"], where.tolist(), len(best)))
                columns = list(zip(*out)) or [[]] * 5
                kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 ["block", "island", "sizes", "elite", "n"])
        return run

    tasks = min(blocks * ISLANDS, 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for number in range(EPOCHS):
        evolved = saved(islands.repartition(tasks, "block", "island").mapInArrow(epoch(number), kind), "packings")
        guests = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                F.col("elite").alias("guest"))
        islands = evolved.drop("n").join(guests, ["block", "island"])
    best = evolved.groupBy("block").agg(F.min_by("elite", F.struct("n", "island")).alias("bins"))

    # Pieces of a block in the order of its sizes take the places that were found for them.
    def place(rows: pa.Table, packing: pa.Table) -> pa.Table:
        bins = packing["bins"].combine_chunks().flatten().to_numpy()
        rows = rows.sort_by([("length", "descending"), *[(c, "ascending") for c in order]])
        length = rows["length"].to_numpy()
        by_bin = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[by_bin])
        opens = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
        before = np.repeat((ends - length[by_bin])[opens], np.diff(opens, append=len(bins)))
        offset = np.empty(len(bins), np.int64)
        offset[by_bin] = ends - length[by_bin] - before
        sequence = (rows["block"].to_numpy() << 20) + bins
        return rows.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.groupBy("block").cogroup(best.groupBy("block")).applyInArrow(
        place, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_texts(read_parquet(spark, folder, "documents"))


def pack_texts(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with a checksum of their ids and their places.  The
    byte-level vocabulary is read from the folder that TOKENIZER_DIR names unless one is given."""
    pieces = tokenized_pieces(docs, vocabulary_folder(vocabularies))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).drop("slot")
