"""Heuristic quality rules with thresholds that adapt to language and source.

Counts of words, symbols and repetition are taken from whole texts with SQL
functions.  Instead of fixed limits, every pair of language and source has its own: quantile
sketches of the ratios give the upper limits beyond which only the tail of
such texts lies.  Small groups use the merged sketch of their language, or of all
documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import SPACE, let, read_parquet
from postlake.session import saved

RATIOS = ["symbol_ratio", "dup_line_ratio", "repeat_ratio", "word_length"]
# Share of a group's documents that lie within the limit of a ratio, and the size of sketches that tell it to about 0.2 %.
WITHIN, SKETCH = 0.98, 1600
# Groups of fewer documents take the thresholds of the next larger group.
LEAST_DOCUMENTS = 100


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, all of them counted once."""
    windows = F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), F.get(words, i)).alias("h"), i.alias("i")))

    def again(s: Column) -> Column:
        same = F.filter(s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (
            (k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(windows), lambda s: let(again(s), covered)))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    lines = let(with_word, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _limits(measured: DataFrame) -> DataFrame:
    """Upper limits of every ratio for each pair of language and source."""
    sketches = saved(measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c, SKETCH).alias(c) for c in RATIOS]), "ratio-sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(c, SKETCH).alias(c) for c in RATIOS])

    def limits(sketch: DataFrame, keys: list[str], name: str) -> DataFrame:
        return sketch.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("n", *[
            F.kll_sketch_get_quantile_double(c, F.lit(WITHIN)).alias(c) for c in RATIOS]).alias(name))

    own = limits(sketches, ["lang", "source"], "own")
    by_lang = limits(merged("lang"), ["lang"], "wide")
    every = limits(merged(), [], "all")
    joined = own.join(by_lang, F.col("own_lang").eqNullSafe(F.col("wide_lang"))).crossJoin(F.broadcast(every))
    return joined.select("own_lang", "own_source", F.when(F.col("own.n") >= LEAST_DOCUMENTS, F.col("own")).when(
        F.col("wide.n") >= LEAST_DOCUMENTS, F.col("wide")).otherwise(F.col("all")).alias("limits"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """One row per row of ``docs`` with its counts, ratios, ``base_failed``
    and ``kept``.

    Texts under 50 words, or with over half of their words in repeated
    windows, fail outright (so do null and empty texts).  The others are kept unless a
    ratio lies beyond the limit of their language and source.  Null languages
    and sources form groups of their own."""
    counted = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                          text_counts(F.col(text_col)).alias("c"))
    words, lines = F.greatest("c.n_words", F.lit(1)), F.greatest("c.lines.n", F.lit(1))
    measured = saved(counted.select(
        "id", "lang", "source", "c.n_words", "c.word_chars", "c.n_symbols",
        F.col("c.lines.dup").cast("long").alias("n_dup_lines"), "c.n_repeat_words",
        (F.col("c.n_symbols") / F.greatest("c.word_chars", F.lit(1))).alias("symbol_ratio"),
        (F.col("c.lines.dup") / lines).alias("dup_line_ratio"), (F.col("c.n_repeat_words") / words).alias("repeat_ratio"),
        (F.col("c.word_chars") / words).alias("word_length")), "text-counts")
    judged = measured.join(_limits(measured), F.col("lang").eqNullSafe(F.col("own_lang"))
                           & F.col("source").eqNullSafe(F.col("own_source")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for c in RATIOS:
        usual &= F.col(c) <= F.coalesce(F.col(f"limits.{c}"), F.lit(float("inf")))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"), (~failed & usual).alias("kept"), *RATIOS)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return judge_quality(read_parquet(spark, folder, "documents"))
