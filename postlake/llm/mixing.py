"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words.  Its documents are lined up by
size, each as long as its expected number of copies; one random offset sets
marks at every whole number, and a document is taken once for each mark on
it.  The line runs over many tasks: documents are numbered within cells, and
the cells' counts are summed up before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import WORD, plain_names, read_parquet
from postlake.session import saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents of one source and similar size that a task numbers at once, about.
CELL_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``target`` for each source of ``sizes`` (source, source_size).

    Sources in order of their names, null last, take the weights in turn and
    share the total size.  None gets more than ``most`` times its own size;
    what it leaves is shared by the others.  Below that limit a target is the
    weight times one common level, found from the running sums of the sources in the
    order in which they reach their limits.  The table has one row per source."""
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * most).withColumn("reach", F.col("cap") / F.col("weight"))
    before = Window.orderBy("reach", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = weighed.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, source_col: str = "source", size_col: str = "size",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number
    of times the mix takes the row.

    Reruns over the same rows agree.  Repeated rows are rows of their own; a
    null source is a source of its own and a null size counts as 0.  Sources without any size have target 0 and
    take nothing.  Columns named like the added ones are replaced."""
    docs = docs.drop("source_size", "target", "copies")
    salts = max(1, docs.count() // CELL_ROWS)
    size, key = F.coalesce(F.col(size_col), F.lit(0)).cast("long"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    cell = ["_source", "_band", "_salt"]
    rows = docs.withColumns({"_size": size, "_key": key, "_source": source}).withColumns({
        "_band": F.floor(4 * F.log2(F.col("_size") + 1)).cast("int"), "_salt": F.pmod("_key", F.lit(salts))})

    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_words"))
    sources = cells.groupBy("_source").agg(F.sum("_words").alias("source_size")).withColumn(
        "source", F.when(F.col("_source") != "", F.expr("substring(_source, 2)")))
    targets = source_targets(sources.select("source", "source_size"), weights, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target")
    line = Window.partitionBy("_source").orderBy("_band", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("_before", F.coalesce(F.sum("_n").over(line), F.lit(0))).join(targets, "_source").select(
        *cell, "_before", "source_size", "target")

    number = F.row_number().over(Window.partitionBy(*cell).orderBy("_size", "_key"))
    rows = rows.withColumn("_number", number).join(placed, cell)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1024)) / 1024
    end = F.col("_before") + F.col("_number")
    copies = F.floor(each * end + offset) - F.floor(each * (end - 1) + offset)
    return rows.withColumn("copies", F.least(copies, F.lit(most)).cast("int")).drop(
        *cell, "_size", "_key", "_number", "_before")


def mixed_rows(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; a row comes as often as the mix takes it."""
    names = plain_names(docs)
    sized = docs.toDF(*names.values()).withColumn("words", F.coalesce(F.regexp_count(names[text_col], F.lit(WORD)), F.lit(0)))
    taken = mix_sources(sized, names[source_col], "words").where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*names.values()).toDF(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix weighted by source."""
    docs = saved(read_parquet(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
