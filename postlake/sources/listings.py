"""Captured listings as delivered by the extractor: JSON Lines (one post per
line) or Parquet, always read with the explicit capture schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlake.schemas import LISTING_CAPTURES


def read_listings(spark: SparkSession, path: str, fmt: str = "json",
                  schema: T.StructType = LISTING_CAPTURES) -> DataFrame:
    """Read captured listings for any number of communities and days.

    JSON Lines files are splittable, so large capture files are read in
    parallel; ``timestampNTZFormat`` keeps capture times zone-less.
    Malformed lines fail the read instead of turning into nulls."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.options(mode="FAILFAST", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                                dateFormat="yyyy-MM-dd")
    return reader.format(fmt).load(path)


def write_listings(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write captured listings as JSON Lines, partitioned by snapshot_date."""
    (df.write.mode(mode).partitionBy("snapshot_date")
     .options(timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", dateFormat="yyyy-MM-dd",
              ignoreNullFields="false")
     .json(path))
