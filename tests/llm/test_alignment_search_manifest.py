"""Token alignment, vector search and the Merkle manifest against brute-force
versions, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm import merkle_manifest, nearest_vectors, token_alignment
from postlake.llm.vocabularies import byte_tokens, piece_tokens, vocabulary_folder

TEXTS = ["", None, " ", "one", "One  one", "naïve 東京 text\r\nnext 12345", "a▁b", "<|endoftext|> and <s>", "word " * 3000,
         " " * 300_000, "x" * 5000, "one", "\x00\x7f", "don't  stop 🙂"]


# ------------------------------------------------------------ alignment

def aligned_by_hand(texts):
    """Counts, links and digest of each text, one token at a time."""
    first, second = byte_tokens(vocabulary_folder()), piece_tokens(vocabulary_folder())
    out = []
    for text in texts:
        a, b = (first.ids(" " + text), second.ids([text])[0]) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(first.bytes[i] for i in a) != whole or b"".join(second.bytes[i] for i in b) != whole:
            out.append((0, 0, [], ""))
            continue
        ends, at = {}, 0
        for k, i in enumerate(a):
            at += len(first.bytes[i])
            ends[at] = k
        groups, links, at, p, q = [], [], 0, 0, 0
        for k, i in enumerate(b):
            at += len(second.bytes[i])
            if at in ends:
                m = ends[at]
                groups.append(",".join(map(str, a[p:m + 1])) + "|" + ",".join(map(str, b[q:k + 1])))
                links.append((a[m], i))
                p, q = m + 1, k + 1
        out.append((len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    return out


def test_alignment_matches_brute_force(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab é東\n  '.7") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = token_alignment.align_tokens(docs)
    strong = token_alignment.with_link_strength(rows, token_alignment.count_links(rows))
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
           for r in strong.collect()}
    want = aligned_by_hand(texts)
    count = Counter(x for _, _, links, _ in want for x in links)
    most: dict[int, int] = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    for i, (a, b, links, digest) in enumerate(want):
        assert got[i] == (a, b, len(links), len(links), sum(count[x] == most[x[1]] for x in links),
                          sum(count[x] for x in links), digest), repr(texts[i])[:60]
    assert sum(a == 0 for a, *_ in want) >= 3  # null, empty, and a text that one side changes


def test_alignment_of_an_empty_table(spark):
    rows = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string, links string"))
    assert token_alignment.with_link_strength(rows, token_alignment.count_links(rows)).count() == 0


# --------------------------------------------------------------- search

def neighbours(vectors, asked, k):
    """The k nearest by comparing everything; vectors as (id, list)."""
    good = {(i, tuple(v)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    size = max((len(v) for _, v in good), default=0)
    out = {}
    for i, v in {x for x in good if x[0] in asked and len(x[1]) == size}:
        scored = sorted((-round(float(np.dot(np.array(v), np.array(w))), 9), j) for j, w in good if j != i and len(w) == size)
        out[i] = [j for _, j in scored[:k]]
    return out


def found(rows):
    out: dict[int, list] = {}
    for r in sorted(rows.collect()):
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_search_finds_nearest(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.3 * rng.normal(size=16)).tolist()) for i in range(4000)]
    rows += [(4000 + i, rows[20][1]) for i in range(200)]  # one vector many times
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] + [1.0] * 15), (9005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    asked = {i for i, _ in rows if i % 20 == 0}
    got = found(nearest_vectors.nearest(table, table.where("vec_id % 20 = 0"), 10))
    want = neighbours(rows, asked, 10)
    assert got.keys() == want.keys() and all(len(got[i]) == 10 for i in want)
    hits = sum(len(set(got[i]) & set(want[i])) for i in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert got[4100] == want[4100]  # ties go to the smaller ids


def test_search_in_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0])], schema)
    assert found(nearest_vectors.nearest(few, few)) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    empty = spark.createDataFrame([], schema)
    assert nearest_vectors.nearest(empty, empty).count() == 0
    assert nearest_vectors.nearest(few, few.where("vec_id = 0").limit(1)).count() == 2
    alone = few.where("vec_id = 0")
    assert nearest_vectors.nearest(alone, alone).count() == 0


def test_search_broadcasts_no_vectors(spark):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(200)], "vec_id long, embedding array<double>")
    plan = nearest_vectors.nearest(table, table.where("vec_id % 20 = 0"), 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [bucket" in plan


def test_visits_come_in_the_order_of_their_chance():
    tables = nearest_vectors.Tables(8, 1.0, 4096 * 64)
    place = np.full(tables.depth, 5.4)
    cells = tables.visits(place, 1.2)
    assert (cells[0] == 5).all() and len({tuple(c) for c in cells.tolist()}) == len(cells)
    beside = np.abs(cells + 0.5 - place).sum(axis=1)
    assert beside[0] == beside.min() and beside[: len(cells) // 4].mean() < beside[-len(cells) // 4:].mean()


# ------------------------------------------------------------- manifest

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def way(levels, i):
    path = []
    for level in levels[:-1]:
        first = i - i % 3
        path += ["".join(level[first:i]), "".join(level[i + 1:first + 3])]
        i //= 3
    return path


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_matches_whole_trees(spark, levels):
    sizes = {None: 5, "": 1, "a": 40, "b": 27, "é": 28, "z": 2}
    rows = [(k, source, sha256(f"{source}{k}".encode()).hexdigest(), "extra") for source, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "key long, source string, node string, total string").repartition(4)
    got = merkle_manifest.manifest(table.drop("total"), "source", ["key"], levels=levels).collect()
    assert len(got) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([sha256(f"{s}{k}".encode()).hexdigest() for k in range(sizes[s])]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for r in got:
        own = trees[r["source"]]
        assert r["path"] == way(own, r["key"]) + way(top, sources.index(r["source"]))
        assert (r["subroot"], r["root"]) == (own[-1][0], top[-1][0])
        assert merkle_manifest.fold(r["node"], r["path"]) == r["root"]
        assert merkle_manifest.fold(digest("other"), r["path"]) != r["root"]


def test_manifest_of_odd_rows(spark):
    schema = "key long, source string, node string"
    assert merkle_manifest.manifest(spark.createDataFrame([], schema), "source", ["key"]).count() == 0
    one = merkle_manifest.manifest(spark.createDataFrame([(None, None, "leaf")], schema), "source", ["key"]).first()
    assert (one["subroot"], one["root"], one["path"]) == ("leaf", "leaf", [])
    same = spark.createDataFrame([(1, "a", "x")] * 4 + [(None, "a", "y")], schema)
    roots = merkle_manifest.manifest(same, "source", ["key"]).select("root", "path").collect()
    assert len(roots) == 5 and {r["root"] for r in roots} == {tree(["y", "x", "x", "x", "x"])[-1][0]}


def test_row_digest_tells_values_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é" * 100_000, None)]
    table = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in table.select(merkle_manifest.row_digest([F.col("x"), F.col("y")])).collect()]
    assert got == [digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in row]) for row in rows]
    assert len(set(got)) == len(rows)


def test_places_in_a_log_follow_from_level_and_number():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27):
        height = 0
        while 3**height < leaves:
            height += 1
        log = merkle_manifest.build_log([str(i) for i in range(leaves)], None)
        nodes = tree([str(i) for i in range(leaves)])
        assert len(log) == sum(map(len, nodes)) and len(nodes) == height + 1
        for level, row in enumerate(nodes):
            assert [log[merkle_manifest.position(level, i, leaves)] for i in range(len(row))] == row
