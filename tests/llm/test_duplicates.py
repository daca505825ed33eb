"""Duplicate detection against brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from postlake.llm.exact_dedup import drop_duplicates, mark_duplicates
from postlake.llm.near_dedup import SAMPLES, band_shape, near_duplicates

SCHEMA = "doc_id long, text string, source string, first_id long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdefg", k=3))

    texts = ["", None, " ", "one", "One  one", "a b c d", "a b\tc d", "x " * 30_000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 8)):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = word()
            texts += [" ".join(own), "\n ".join(own).upper()]
    return [(i, t, "s", 0) for i, t in enumerate(texts)]


def test_exact_groups(spark, rows):
    want = {}
    for i, t, *_ in rows:
        want.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in want.items() for i in ids}
    got = mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)


def test_one_text_over_many_ranges(spark):
    docs = spark.range(5000).selectExpr("id + 7 as doc_id", "if(id % 3 = 0, 'same text', string(id)) as text")
    got = mark_duplicates(docs).where("group_size > 1").collect()
    assert len(got) == 1667 and {(r.keep_id, r.group_size) for r in got} == {(7, 1667)}
    assert [r.doc_id for r in got if r.kept] == [7]


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a", "s", 1), (5, "a", "s", 1), (None, "a", None, 1), (None, "b", None, 2)], SCHEMA)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(5, "a", "s", 1), (None, "b", None, 2)}
    assert kept.count() == 2 and near_duplicates(docs).count() == 4


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_groups(spark, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_corpus_has_no_texts_with_four_fifths_in_common(spark, sf):
    # 104 words give 100 shingles; replacing the last 10 leaves 90 of 110 in common, 15 leave 85 of 115.
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:-10] + [f"x{i}" for i in range(10)], words[:-15] + [f"y{i}" for i in range(15)]]
    docs = spark.createDataFrame([(i, " ".join(t), "s", 0) for i, t in enumerate(texts)], SCHEMA)
    stage = dict(corpus_pipeline.STAGES)["near dedup"]
    assert [r.doc_id for r in stage(spark, docs, sf).collect()] == [0, 2]


@pytest.mark.parametrize("percent", [3, 50, 80, 85, 100])
def test_bands_find_pairs_at_the_threshold(percent):
    bands, rows = band_shape(percent)
    assert bands * rows <= SAMPLES and (1 - (percent / 100) ** rows) ** bands <= 1 / 80_000


def test_stages_keep_columns_of_an_empty_table(spark, sf):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf).count() == 0
