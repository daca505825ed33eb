"""Read the input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_captures")


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "capture_runs")


def raw_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_wide_rows")


def raw_narrow(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_narrow_rows")


def watched(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watched_communities")


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_responses")
