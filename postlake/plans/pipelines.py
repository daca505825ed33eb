"""The ETL pipeline: extract listings to the raw zone, curate snapshots,
publish and catalogue the curated table, load it into a warehouse.

Curation of one snapshot: read the landed CSV as text, drop posts without a
title or URL, parse the score leniently, scale it to [0, 1] between the
snapshot's minimum and maximum, lower-case the title, publish as Parquet
under stable names and register the catalog table.  The bounds are one
global aggregate (partial per task, then final); they are checked before
anything is replaced, so a snapshot without a valid score fails and the
previous publication stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake import functions as PF
from postlake.functions import sql_text as Q
from postlake.operators import captures as C
from postlake.operators import curate as K
from postlake.schemas import NARROW_COLUMNS, POST_TYPED, WIDE_COLUMNS
from postlake.session import work_dir
from postlake.sources import catalog, csv, raw_zone, tables
from postlake.sources.publish import publish, published

HOT_COMMUNITY = "clinchcraft"


class NoValidScore(RuntimeError):
    """A snapshot has no parsable score, so it cannot be normalized."""


# ---------------------------------------------------------------- extract

def extract(captures: DataFrame, runs: DataFrame, n: int = 50, tz: str = "UTC") -> DataFrame:
    """Top-n posts of each community-day's authoritative capture as the
    14 post columns, keyed by community and snapshot_date."""
    listing = C.daily_listing(captures, runs, n)
    return C.project_posts(listing, tz=tz, keep=("community", "snapshot_date"))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed wide raw zone back with the typed post schema."""
    df = raw_zone.read_whole_zone(spark, root, POST_TYPED, mode="FAILFAST", timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    return df.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))


def extract_to_raw(captures: DataFrame, runs: DataFrame, root: str, n: int = 50,
                   tz: str = "UTC") -> str:
    """Land the extracted listings as raw CSV, one partition per community-day."""
    return raw_zone.land(extract(captures, runs, n, tz), root)


# ---------------------------------------------------------------- curate

def curate(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Pure curation with known bounds: normalized score, lower-case title."""
    return K.lower_title(K.normalize_with(df, lo, hi))


def checked_bounds(df: DataFrame) -> tuple[int, int]:
    """Global score bounds of complete rows; raises ``NoValidScore``."""
    row = K.score_bounds(df).first()
    if row is None or row["valid_scores"] == 0:
        raise NoValidScore("no row has a valid score; the previous output is kept")
    return row["score_min"], row["score_max"]


def transform(spark: SparkSession, raw_path: str, out_path: str, table: str,
              layout: str = "wide", name: str = "curated_posts", num_files: int = 1) -> DataFrame:
    """Curate one landed snapshot folder, publish it and register ``table``."""
    reader = raw_zone.read_wide if layout == "wide" else raw_zone.read_narrow
    complete = K.drop_incomplete(reader(spark, raw_path))
    lo, hi = checked_bounds(complete)
    publish(curate(complete, lo, hi), out_path, name, num_files)
    return catalog.register_table(spark, table, published(spark, out_path))


def curate_partitioned(df: DataFrame, by: list[str]) -> DataFrame:
    """Curate many snapshots at once with bounds per ``by`` group; groups
    without any valid score are left out (see ``skipped_snapshots``)."""
    complete = K.drop_incomplete(df)
    s = PF.lenient_int("score")
    # Bounds and valid-score counts per group in one aggregate; groups
    # without a valid score fall out of the inner join.
    bounds = K.group_bounds(complete, by).where(F.col("_valid") > 0)
    scaled = complete.join(bounds, list(by)).withColumn(
        "score_normalized", K.scaled(s, F.col("_lo"), F.col("_hi")))
    return K.lower_title(scaled.drop("_lo", "_hi", "_valid"))


def skipped_snapshots(df: DataFrame, by: list[str]) -> DataFrame:
    """Groups with complete rows but no valid score."""
    return K.score_bounds(K.drop_incomplete(df), by).where(F.col("valid_scores") == 0).select(*by)


def skipped_current_snapshots(raw: DataFrame, by: list[str]) -> DataFrame:
    """Current snapshots (newest landing) with complete rows but no valid score.

    Two small hash aggregates (per landing, then per snapshot) instead of a
    window over every row, so the report costs one narrow shuffle."""
    complete = F.col("title").isNotNull() & F.col("url").isNotNull()
    per_landing = raw.groupBy(*by, "landed_at").agg(
        F.count(F.when(complete, 1)).alias("kept"),
        F.count(F.when(complete, PF.lenient_int("score"))).alias("valid"))
    newest = per_landing.groupBy(*by).agg(
        F.max_by(F.struct("kept", "valid"), F.col("landed_at")).alias("_n"))
    return newest.where((F.col("_n.kept") > 0) & (F.col("_n.valid") == 0)).select(*by)


# ---------------------------------------------------------------- jobs

def snapshot_rows(raw: DataFrame, community: str, day: str | None,
                  columns: list[str]) -> tuple[DataFrame, str]:
    """Rows of the newest landing of (community, day); ``day`` defaults to
    the community's newest snapshot_date."""
    rows = raw.where(F.col("community") == community)
    if day is None:
        day = rows.agg(F.max("snapshot_date")).first()[0]
    rows = rows.where(F.col("snapshot_date") == day)
    return K.current_landing(rows).select("community", "snapshot_date", *columns), day


def curate_wide_snapshot(spark: SparkSession, base_dir: str, community: str = HOT_COMMUNITY,
                         day: str | None = None, table: str = "curated_posts_wide") -> DataFrame:
    """Flagship: land one wide snapshot in the raw zone, curate, publish, catalogue."""
    curated, ws = curated_snapshot(spark, base_dir, community, day, "curate_wide_snapshot")
    path = f"{ws}/curated"
    publish(curated, path, "curated_posts")
    return catalog.register_table(spark, table, published(spark, path))


def curate_narrow_snapshot(spark: SparkSession, base_dir: str, community: str = HOT_COMMUNITY,
                           day: str | None = None, table: str = "curated_posts_narrow") -> DataFrame:
    """The same transform on a snapshot of the five-column narrow layout."""
    rows, day = snapshot_rows(tables.raw_narrow(spark, base_dir), community, day, NARROW_COLUMNS)
    ws = work_dir(spark, "curate_narrow_snapshot")
    raw_zone.land(rows, ws)
    return transform(spark, raw_zone.partition_path(ws, community, day), f"{ws}/curated", table,
                     layout="narrow")


def curated_snapshot(spark: SparkSession, base_dir: str, community: str = HOT_COMMUNITY,
                     day: str | None = None, name: str = "curated") -> tuple[DataFrame, str]:
    """Land the current wide snapshot of (community, day), read it back from
    the raw zone and curate it.  Returns the lazy curated rows and the work
    folder; raises ``NoValidScore`` before anything is published."""
    rows, day = snapshot_rows(tables.raw_wide(spark, base_dir), community, day, WIDE_COLUMNS)
    ws = work_dir(spark, name)
    raw_zone.land(rows, ws)
    complete = K.drop_incomplete(raw_zone.read_wide(spark, raw_zone.partition_path(ws, community, day)))
    lo, hi = checked_bounds(complete)
    return curate(complete, lo, hi), ws


def extract_listings_to_raw(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Daily extraction of every community-day to raw CSV; returns the landed rows."""
    ws = work_dir(spark, "extract_listings_to_raw")
    extract_to_raw(tables.captures(spark, base_dir), tables.runs(spark, base_dir), ws, n)
    return read_landed(spark, ws)


def backfill(captures: DataFrame, runs: DataFrame, root: str, first, last, n: int = 50) -> None:
    """Make the raw zone of the days first..last what one extraction would land now.

    Community-days that are due are landed anew.  Those that were landed earlier but are no
    longer due, because their run was later marked as failed, are landed as
    empty snapshots.  Only partitions in the range are replaced, so a stopped
    backfill can be repeated and gives the same raw zone as one clean run."""
    spark = captures.sparkSession
    due = F.col("snapshot_date").between(F.lit(first), F.lit(last))
    landed = raw_zone.landed_days(spark, root, first, last)
    listing = extract(captures.where(due), runs.where(due), n)
    raw_zone.land(listing, root)
    if landed:
        keys = listing.select("community", F.col("snapshot_date").cast("string")).distinct()
        earlier = spark.createDataFrame(landed, "community string, snapshot_date string")
        for community, day in earlier.join(keys, ["community", "snapshot_date"], "left_anti").collect():
            raw_zone.land_nothing(spark, root, community, day)


def backfill_raw_snapshots(spark: SparkSession, base_dir: str, first=None, last=None,
                           n: int = 50) -> DataFrame:
    """Re-land a range of days (default: the whole span) from the captures."""
    cap, runs = tables.captures(spark, base_dir), tables.runs(spark, base_dir)
    if first is None or last is None:
        lo, hi = cap.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        first, last = first or lo, last or hi
    ws = work_dir(spark, "backfill_raw_snapshots")
    backfill(cap, runs, ws, first, last, n)
    return read_landed(spark, ws).where(F.col("snapshot_date").between(F.lit(first), F.lit(last)))


def daily_extract_and_curate(spark: SparkSession, base_dir: str, day=None, n: int = 50) -> DataFrame:
    """End-to-end daily run: land every community's listing of ``day``, then
    curate each community's snapshot with its own bounds and publish one
    Parquet partition per community.  A community without any valid score
    is reported and left out; the others are still published."""
    cap, runs = tables.captures(spark, base_dir), tables.runs(spark, base_dir)
    if day is None:
        day = cap.agg(F.max("snapshot_date")).first()[0]
    ws = work_dir(spark, "daily_extract_and_curate")
    on_day = F.col("snapshot_date") == F.lit(day)
    extract_to_raw(cap.where(on_day), runs.where(on_day), ws, n)
    landed = raw_zone.read_zone(spark, ws, "wide").where(F.col("snapshot_date") == str(day))
    rows = landed.select("community", *WIDE_COLUMNS)
    skipped_snapshots(rows, ["community"]).write.mode("overwrite").parquet(f"{ws}/skipped")
    curated = curate_partitioned(rows, ["community"])
    curated.hint("rebalance", "community").write.mode("overwrite").partitionBy("community") \
        .parquet(f"{ws}/curated")
    t = catalog.register_table(spark, "curated_daily", f"{ws}/curated", partitioned=["community"],
                               schema=curated.schema)
    return t.select("community", *WIDE_COLUMNS, "score_normalized")


def publish_curated_files(spark: SparkSession, base_dir: str, num_files: int = 1,
                          name: str = "curated_posts") -> DataFrame:
    """Publish the flagship's curated rows as ``num_files`` stably named files."""
    curated, ws = curated_snapshot(spark, base_dir, name="publish_curated_files")
    path = f"{ws}/published"
    publish(curated, path, name, num_files)
    return spark.read.schema(curated.schema).parquet(published(spark, path))


def register_curated_table(spark: SparkSession, base_dir: str,
                           table: str = "curated_posts") -> DataFrame:
    """Publish the curated rows and register them as catalog table ``table``."""
    curated, ws = curated_snapshot(spark, base_dir, name="register_curated_table")
    path = f"{ws}/published"
    publish(curated, path, table)
    return catalog.register_table(spark, table, published(spark, path))


DERBY_URL = "jdbc:derby:memory:postlake_warehouse;create=true"


def load_curated_warehouse(spark: SparkSession, base_dir: str, url: str = DERBY_URL,
                           table: str = "CURATED_POSTS") -> DataFrame:
    """Load the curated rows into a warehouse table over JDBC (overwrite)."""
    from postlake.sources.warehouse import load_warehouse, read_warehouse
    curated, _ = curated_snapshot(spark, base_dir, name="load_curated_warehouse")
    load_warehouse(curated, url, table)
    return read_warehouse(spark, url, table)


def export_curated_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated rows as CSV and read the files back as text."""
    curated, ws = curated_snapshot(spark, base_dir, name="export_curated_csv")
    path = f"{ws}/export"
    csv.write_csv(curated, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in curated.columns])
    return csv.read_csv(spark, path, schema)


CURATE_WIDE_SNAPSHOT_SQL = """
WITH s AS (SELECT * FROM raw_wide_rows WHERE community = 'clinchcraft' AND snapshot_date =
             (SELECT max(snapshot_date) FROM raw_wide_rows WHERE community = 'clinchcraft')),
c AS (SELECT *, __INT__ AS s FROM s WHERE landed_at = (SELECT max(landed_at) FROM s)
        AND title IS NOT NULL AND url IS NOT NULL),
b AS (SELECT min(s) AS lo, max(s) AS hi FROM c)
SELECT __LOWER__ AS title, score, url, author, num_comments, created_utc, link_flair_text, upvote_ratio,
       title_length, is_self, total_awards_received, over_18, distinguised, subreddit_subscribers,
       CASE WHEN hi <> lo THEN CAST(s - lo AS DOUBLE) / (hi - lo) END AS score_normalized
FROM c, b
""".replace("__INT__", Q.sql(Q.LENIENT_INT32, "score")).replace("__LOWER__", Q.sql(Q.LOWER, "title"))

CURATE_NARROW_SNAPSHOT_SQL = """
WITH s AS (SELECT * FROM raw_narrow_rows WHERE community = 'clinchcraft' AND snapshot_date =
             (SELECT max(snapshot_date) FROM raw_narrow_rows WHERE community = 'clinchcraft')),
c AS (SELECT *, __INT__ AS s FROM s WHERE landed_at = (SELECT max(landed_at) FROM s)
        AND title IS NOT NULL AND url IS NOT NULL),
b AS (SELECT min(s) AS lo, max(s) AS hi FROM c)
SELECT __LOWER__ AS title, score, url, num_comments, created,
       CASE WHEN hi <> lo THEN CAST(s - lo AS DOUBLE) / (hi - lo) END AS score_normalized
FROM c, b
""".replace("__INT__", Q.sql(Q.LENIENT_INT32, "score")).replace("__LOWER__", Q.sql(Q.LOWER, "title"))

PUBLISH_CURATED_FILES_SQL = CURATE_WIDE_SNAPSHOT_SQL
REGISTER_CURATED_TABLE_SQL = CURATE_WIDE_SNAPSHOT_SQL
LOAD_CURATED_WAREHOUSE_SQL = CURATE_WIDE_SNAPSHOT_SQL

EXTRACT_LISTINGS_TO_RAW_SQL = """
SELECT community, snapshot_date, NULLIF(title, '') AS title, score, NULLIF(url, '') AS url,
       NULLIF(__AUTHOR__, '') AS author, num_comments, __EPOCH__ AS created_utc,
       NULLIF(link_flair_text, '') AS link_flair_text, upvote_ratio, CAST(length(title) AS INTEGER) AS title_length,
       is_self, total_awards_received, over_18, NULLIF(distinguished, '') AS distinguised, subreddit_subscribers
FROM (__LISTING__)
""".replace("__AUTHOR__", Q.sql(Q.AUTHOR, "author")).replace(
    "__EPOCH__", Q.sql(Q.EPOCH_UTC, "created_utc")).replace("__LISTING__", Q.DAILY_LISTING_SQL)
BACKFILL_RAW_SNAPSHOTS_SQL = EXTRACT_LISTINGS_TO_RAW_SQL

DAILY_EXTRACT_AND_CURATE_SQL = """
WITH d AS (SELECT * FROM (__LISTING__) WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_captures)),
c AS (SELECT * FROM d WHERE NULLIF(title, '') IS NOT NULL AND url IS NOT NULL),
b AS (SELECT *, min(score) OVER (PARTITION BY community) AS lo, max(score) OVER (PARTITION BY community) AS hi FROM c)
SELECT community, __LOWER__ AS title, CAST(score AS VARCHAR) AS score, url, __AUTHOR__ AS author,
       CAST(num_comments AS VARCHAR) AS num_comments, strftime(__EPOCH__, '%Y-%m-%d %H:%M:%S') AS created_utc,
       NULLIF(link_flair_text, '') AS link_flair_text, CAST(upvote_ratio AS VARCHAR) AS upvote_ratio,
       CAST(length(title) AS VARCHAR) AS title_length, CASE WHEN is_self THEN 'True' ELSE 'False' END AS is_self,
       CAST(total_awards_received AS VARCHAR) AS total_awards_received,
       CASE WHEN over_18 THEN 'True' ELSE 'False' END AS over_18, NULLIF(distinguished, '') AS distinguised,
       CAST(subreddit_subscribers AS VARCHAR) AS subreddit_subscribers,
       CASE WHEN hi <> lo THEN CAST(score - lo AS DOUBLE) / (hi - lo) END AS score_normalized
FROM b WHERE hi IS NOT NULL
""".replace("__AUTHOR__", Q.sql(Q.AUTHOR, "author")).replace(
    "__EPOCH__", Q.sql(Q.EPOCH_UTC, "created_utc")).replace("__LISTING__", Q.DAILY_LISTING_SQL).replace(
    "__LOWER__", Q.sql(Q.LOWER, "title"))
