"""Rules, mixing, shards, urls, packing and learned scores, on texts made up
here or with held-out accuracy on the test tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlake.llm import language_id, quality_classifier, toxicity
from postlake.llm.common import held_out, read_parquet
from postlake.llm.mixing import mix_sources, mixed_rows
from postlake.llm.packing import best_fit, evolve, pack_texts
from postlake.llm.quality_rules import judge_quality
from postlake.llm.sharding import assign_shards
from postlake.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a", "a b c a b c", "x x x x x", "one\ntwo\none\n \none #|", "é ü " * 40, "w " * 20_000,
         "\x1c\x85 b", " ".join(map(str, range(60))), "a  b \n c"]


def _counts(text):
    words = WORDS.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_counts_of_rules(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)], DOCS)
    for r in judge_quality(docs).collect():
        want = _counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert judge_quality(docs.limit(0)).count() == 0


def test_limits_follow_the_tail_of_a_group(spark):
    # A fifth of the made-up tables repeats many lines, which is usual for them; one text of symbols is not.
    rows = []
    for i in range(500):
        lines = [" ".join(f"w{i}x{j}y{k}" for k in range(8)) for j in range(20)]
        rows.append((i, "\n".join(lines + ["total"] * 8 * (i % 5 == 0)) + " #" * 200 * (i == 1), "en", "tables"))
    got = judge_quality(spark.createDataFrame(rows, DOCS)).where("not kept").collect()
    assert [r.doc_id for r in got] == [1]


def _targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, total = {s: weights[i % 3] for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        level = (total - sum(target.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3 * sizes[s] for s in over}


def test_mix_reaches_targets(spark):
    rows = [(i, "ab\u00e9"[i % 7 % 3] if i % 11 else None, i * 37 % 400) for i in range(9000)] + [(0, "tiny", 5), (1, "zero", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got, sizes, taken = mix_sources(docs).collect(), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    want = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] + 400 for s in want)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i if i % 9 else None, "x" * (i % 50), None, None) for i in range(3000)] + [(-1, "y" * 9000, None, None)]
    got = assign_shards(spark.createDataFrame(rows, DOCS), limit=4000).collect()
    total = Counter()
    for r in got:
        total[r.shard] += r.n_bytes
    assert len(got) == len(rows) and all(r.shard_bytes == total[r.shard] for r in got)
    assert [r.doc_id for r in got if r.shard_bytes > 4000 and r.n_bytes > 4000] == [-1]
    assert sum(b > 4000 for b in total.values()) == 1
    assert not any(a != b and b.startswith(a) for a in total for b in total)


def test_url_rules(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://A.NET/x?y": ("a.net", "/x", "net/"),
            "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/"),
            "http://notexample.com/de/1": ("notexample.com", "/de/1", None), "http://a.net": ("a.net", "", None),
            "http://b.org/fr/#a/b": ("b.org", "/fr/", "org/fr/"), "x://example.com/de/": ("example.com", "/de/", "example.com/de/")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))


def test_bad_templates_are_rejected(spark):
    pages = [(i, f"http://a.b/{'ads' if i % 2 else 'news'}/{i}", bool(i % 2) if i < 60 else None) for i in range(100)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad boolean"), bad_col="bad").collect()
    assert {(r.page_id % 2, r.verdict) for r in got} == {(1, "block"), (0, "allow")}


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    urls = [f"http://a.example.com/{'de' if i < 40 else 'es' if i < 70 else f's{i % 3}'}/{i}" for i in range(1000)]
    urls += [f"http://b.example.com/user{i}/{'ads' if i % 2 else 'posts'}/{i}" for i in range(100)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(40))
    assert {r.template for r in got if r.page_id >= 1000} == {"/*/ads/*", "/*/posts/*"}


def test_packed_pieces_restore_all_tokens(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS * 3)], DOCS)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, places = defaultdict(list), defaultdict(list)
    for r in pack_texts(docs).collect():
        got[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS * 3):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(got[i], key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for own in places.values():
        ends = [o + n for o, n in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= sum(n for own in places.values() for _, n in own) // 2048 + 2


def test_packing_takes_special_tokens_and_long_white_space(spark):
    texts = ["a<|endoftext|>b", " " * 2_000_000, "\n" * 1_000_000 + "end", "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = defaultdict(dict)
    for r in pack_texts(docs).collect():
        got[r.doc_id][r.start] = (r.length, r.ids_crc32)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == {k: (n, zlib.crc32(ids[k:k + n].tobytes())) for k, (n, _) in got[i].items()}
        assert sum(n for n, _ in got[i].values()) == len(ids)
    assert 50256 in tokenizer.encode(texts[0], add_special_tokens=False).ids


def test_evolution_needs_fewer_windows_than_best_fit():
    # Made-up pieces of which every three fill a window exactly.
    rng = np.random.default_rng(0)
    one, two = rng.integers(500, 801, 400), rng.integers(500, 701, 400)
    sizes = np.sort(np.concatenate([one, two, 2048 - one - two]))[::-1].copy()
    plain = best_fit(sizes, list(range(1200)), [], 2048)
    packed = evolve(sizes, [], 2048, np.random.default_rng(1))
    assert sorted(i for b in packed for i in b) == list(range(1200)) and all(sizes[b].sum() <= 2048 for b in packed)
    assert len(packed) <= 420 < 435 < len(plain)


def test_selection_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "target", "_size", "_words", "_copy", "copies", "quality_score", "_band", "words", "c0"]
    rows = [tuple([i, f"word {i} " * 20, "a"] + [f"{n}{i}" for n in names[3:]]) for i in range(30)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    for kept in (quality_classifier.good_rows(docs, None), mixed_rows(docs)):
        assert kept.schema.names == names and sorted(map(tuple, kept.collect())) == rows


def test_languages_of_held_out_texts(spark, sf):
    docs = read_parquet(spark, sf, "documents")
    found = {r.doc_id: r for r in language_id.document_languages(spark, sf).collect()}
    right = [found[r.doc_id].lang_pred == r.lang for r in docs.collect() if r.lang and found[r.doc_id].held_out]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(1, None, "a", "b"), (2, "12 !", "a", "b")], DOCS)
    assert {r.lang_pred for r in language_id.identify(odd, language_id.fit(docs)).collect()} == {"und"}
    assert language_id.fit(odd.limit(0)) is None


@pytest.mark.parametrize("job, label, least", [(quality_classifier.document_quality, "quality", 0.97),
                                               (toxicity.document_toxicity, "toxic", 0.93)])
def test_scores_of_held_out_texts(spark, sf, job, label, least):
    known = {r.doc_id: r[label] for r in read_parquet(spark, sf, "labels").collect()}
    right = [r.predicted == known[r.doc_id] for r in job(spark, sf).collect() if r.held_out and r.doc_id in known]
    assert np.mean(right) > least


def test_quality_is_learned_from_every_labelled_text(spark):
    # Made up: a good text in upper case for every 99 bad ones in lower case, more than several blocks hold.
    n = 21_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, F.concat(F.lit("WORD "), "id"))
                                 .otherwise(F.concat(F.lit("word "), "id")).alias("text"))
    docs = docs.union(spark.range(n, n + 12_000).select("id", F.concat(F.lit("word "), "id")))
    labels = docs.select("doc_id", F.col("text").startswith("WORD").cast("int").alias("quality"))
    features = quality_classifier.labelled_features(docs, labels, "quality", "doc_id", "text")
    assert features.count() == docs.where(~held_out()).count() > 20_000
    model = quality_classifier.fit(docs, labels)
    assert quality_classifier.good_rows(docs, model).where("text LIKE 'WORD%'").count() == n // 100
    assert quality_classifier.good_rows(docs, model).count() == n // 100
    assert quality_classifier.fit(docs, labels.limit(0)) is None


def test_disguised_words_are_restored(spark):
    # Mild insults, disguised here on purpose.
    docs = spark.createDataFrame([(1, "the idiot is stupid and the clown is a loser " * 50, None, None)], DOCS)
    model = toxicity.letter_model(docs)
    assert [toxicity.restore(x, model) for x in ("1d10t", "stuuuupid", "c.l.o.w.n", "lo$er")] == [
        "idiot", "stupid", "clown", "loser"]
    assert "idiot" in toxicity.words_of("you I D I O T now")


def test_disguises_at_edges_and_gaps_are_restored(spark):
    # Mild insults, disguised here on purpose.
    text = "what a stupid idea and you idiot are the clown that said it to you at a time " * 50
    model = toxicity.letter_model(spark.createDataFrame([(1, text, None, None)], DOCS))
    known = toxicity.Marks(model)
    for disguised, word in [("$tupid", "stupid"), ("!diot", "idiot"), ("stuupid", "stupid"), ("!d!ot!!", "idiot"),
                            ("what a s t u p i d idea", "stupid"), ("y o u i d i o t", "idiot"), ("stu pid", "stupid"),
                            ("said clo wn", "clown"), ("stupi d", "stupid"), ("x" * 300 + " 1d10t", "idiot")]:
        assert set(known[word]) <= known.of_text(disguised), disguised
    assert toxicity.restore("$tupid" * 50, model) == "stupid" * 50
    assert toxicity.restore("you at a time", model) == "you at a time"


def test_chosen_marks_are_found_in_every_token(spark):
    # Made up at random from letters, symbols and spaces.
    draw = np.random.default_rng(5)
    texts = [None, "", "a,a b", "it's , ok"] + ["".join(draw.choice(list("aabbcdel o1!$ .,é-"), 40)) for _ in range(400)]
    model = toxicity.letter_model(spark.createDataFrame([(1, "able bodied cello decals " * 50, None, None)], DOCS))
    every = [toxicity.Marks(model).of_text(x) for x in texts]
    chosen = {mark: k for k, mark in enumerate(sorted(set().union(*every))[::9])}
    known = toxicity.Marks(model, chosen)
    assert [known.of_text(x) for x in texts] == [{chosen[m] for m in own if m in chosen} for own in every]
