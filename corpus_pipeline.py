"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Every stage reads what the one before
it kept, and its result is saved as Parquet in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import exact_dedup, mixing, near_dedup, packing, quality_classifier
from postlake.llm.common import read_parquet
from postlake.session import saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking, learned from the labelled ones, does not reject."""
    model = quality_classifier.fit(docs, read_parquet(spark, folder, "labels"))
    return quality_classifier.good_rows(docs, model)


def different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def different_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its shingles."""
    groups = near_dedup.near_duplicates(docs, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in their target shares; some come more than once."""
    return mixing.mixed_rows(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", different_texts),
    ("near dedup", different_contents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_parquet(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
