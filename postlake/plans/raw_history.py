"""The raw zone as a history: what its text columns hold, creation times in
UTC, and one complete table of all listings.

Landed rows are never changed here; every job stores its result apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import functions as PF
from postlake.operators import captures as C
from postlake.operators import curate as K
from postlake.plans.pipelines import EXTRACT_LISTINGS_TO_RAW_SQL, extract
from postlake.plans.post_history import LISTING_SCAN_SQL
from postlake.plans.raw_reports import RAW_TYPED_CONVERSION_SQL, typed_raw
from postlake.schemas import WIDE_COLUMNS
from postlake.session import saved, work_dir
from postlake.sources import catalog, tables
from postlake.sources.pages import scan_pages

# ---------------------------------------------------------------- schema

# Types from narrow to wide, each with the reading of a text as that type (null: it does not fit).
READINGS = {
    "boolean": lambda c: F.when(c.rlike(r"^(?i:true|false)\z"), c.try_cast("boolean")),
    "bigint": lambda c: F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint")),
    "double": lambda c: F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), c.try_cast("double")),
    "date": PF.text_date,
    "timestamp": PF.text_timestamp,
}


def column_types(rows: DataFrame, percent: int = 95) -> DataFrame:
    """For each text column of ``rows`` the first type that ``percent`` of its values fit.

    Every different text is counted once before it is tried as the types, so the
    patterns run on distinct values and the exact distinct counts cost no further shuffle."""
    cells = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rows.columns])).alias("_c")).select("_c.*")
    texts = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    sums = texts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        *[F.sum(F.when(read(F.col("value")).isNotNull(), F.col("n"))).alias(f"_{t}") for t, read in READINGS.items()])
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rows.columns))).alias("column_name"))
    all_columns = names.join(sums, "column_name", "left").na.fill(0)
    filled = F.col("rows") - F.col("nulls")
    found = F.coalesce(*[F.when((filled > 0) & (F.col(f"_{t}") * 100 >= filled * percent), F.struct(
        F.lit(t).alias("type"), (filled - F.col(f"_{t}")).alias("misfits"))) for t in READINGS],
        F.struct(F.lit("string").alias("type"), F.lit(0).cast("bigint").alias("misfits")))
    return all_columns.select("column_name", found.alias("_f"), "rows", "nulls", "distinct_values").select(
        "column_name", "_f.type", "rows", "nulls", "distinct_values", "_f.misfits")


def crawl_raw_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type that each text column of both raw layouts really holds.

    Each layout becomes a catalog table, ``crawled_wide`` and ``crawled_narrow``, with
    these types; values that do not fit are null there."""
    found = []
    for layout, rows in (("wide", tables.raw_wide(spark, base_dir)), ("narrow", tables.raw_narrow(spark, base_dir))):
        types = saved(column_types(rows.drop("landed_at")), f"crawl-{layout}")
        kinds = {r["column_name"]: r["type"] for r in types.collect()}  # one row for each column
        typed = rows.select(*[READINGS[kinds[c]](F.col(c)).alias(c) if kinds.get(c) in READINGS else F.col(c)
                              for c in rows.columns])
        path = f"{work_dir(spark, 'crawl_raw_zone')}/{layout}"
        typed.write.parquet(path)
        catalog.register_table(spark, f"crawled_{layout}", path, schema=typed.schema)
        found.append(types.select(F.lit(layout).alias("layout"), "*"))
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------- creation times

def _wall(instant: Column) -> Column:
    """Wall-clock time in the row's ``_zone`` at a UTC time."""
    return F.convert_timezone(F.lit("UTC"), F.col("_zone"), instant)


def created_in_utc(rows: DataFrame, watched: DataFrame) -> DataFrame:
    """Raw rows whose ``created_utc``, landed as local time of the extracting
    host, is UTC, with ``time_problem`` where that is not certain.

    A local time has the zone's offset of the day before or of the day after.  An
    offset counts if it leads back to the same local time: none does in the hour that
    clocks skip, both do in the hour that comes twice, of which the first is taken."""
    # A name is a zone if it can be read as one; other names would stop the conversion.
    known = F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), F.col("host_tz")), F.lit("yyyy-MM-dd VV"))
    zones = watched.where(known.isNotNull()).select("community", F.col("host_tz").alias("_zone"))
    local = rows.join(zones, "community", "left").withColumn("_local", PF.text_timestamp("created_utc"))
    for name, days in (("_before", -1), ("_after", 1)):
        near = F.timestamp_add("DAY", F.lit(days), F.col("_local"))
        local = local.withColumn(name, F.timestamp_add("SECOND", F.timestamp_diff("SECOND", _wall(near), near), F.col("_local")))
    before, after = [F.when(_wall(F.col(c)) == F.col("_local"), F.col(c)) for c in ("_before", "_after")]
    utc = local.withColumn("_utc", F.least(before, after)).withColumn(
        "time_problem", F.when(F.col("_local").isNull(), "unreadable").when(F.col("_zone").isNull(), "no_zone")
        .when(F.col("_utc").isNull(), "skipped").when(before != after, "repeated"))
    text = F.substring(F.col("_utc").cast("string"), 1, 19)
    return utc.select(*[text.alias(c) if c == "created_utc" else F.col(c) for c in rows.columns], "time_problem")


def correct_raw_created_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide raw history with creation times in UTC, stored beside the landed
    rows.  It always starts from the landed rows, so running it again shifts no time twice."""
    return saved(created_in_utc(tables.raw_wide(spark, base_dir), tables.watched(spark, base_dir)), "corrected-times")


# --------------------------------------------------------- complete history

def newest_pages(posts: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` ranks of each community-day's newest delivered listing."""
    newest = posts.groupBy("community", "snapshot_date").agg(
        F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("capture_id"))
    return posts.where(F.col("listing_rank") <= n).join(newest, newest.columns, "left_semi")


def landed_posts(rows: DataFrame, watched: DataFrame) -> DataFrame:
    """Typed posts of each community-day's newest landing; columns that the layout lacks are null."""
    wide = rows.withColumnsRenamed({"created": "created_utc"})
    wide = wide.withColumns({c: F.lit(None).cast("string") for c in WIDE_COLUMNS if c not in wide.columns})
    return typed_raw(created_in_utc(K.current_landing(wide), watched)).where(F.col("snapshot_date").isNotNull())


def first_source(sources: dict[str, DataFrame]) -> DataFrame:
    """For each community-day the rows of the first of ``sources`` that has any, with its name in ``source``."""
    rows = reduce(DataFrame.unionByName, [
        df.withColumns({"source": F.lit(name), "_order": F.lit(i)}) for i, (name, df) in enumerate(sources.items())])
    first = rows.groupBy("community", "snapshot_date").agg(F.min("_order").alias("_order"))
    return rows.join(first, first.columns, "left_semi").drop("_order")


def complete_listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed history of all listings, stored as table ``listing_history``.

    Days without a successful capture are filled from delivered pages, else
    from what was landed in the raw zone."""
    watched = tables.watched(spark, base_dir)
    key = ("community", "snapshot_date")
    # Pages are parsed once; three later steps read the posts.
    pages = saved(scan_pages(tables.responses(spark, base_dir)), "page-posts")
    sources = {
        "captures": extract(tables.captures(spark, base_dir), tables.runs(spark, base_dir)),
        "pages": C.project_posts(newest_pages(pages), keep=key),
        "wide": landed_posts(tables.raw_wide(spark, base_dir), watched),
        "narrow": landed_posts(tables.raw_narrow(spark, base_dir), watched),
    }
    kinds = dict(sources["captures"].dtypes)
    same = {name: df.select(*key, *[
        (F.nullif(F.col(c), F.lit("")) if kinds[c] == "string" else F.col(c).cast(kinds[c])).alias(c) for c in WIDE_COLUMNS])
        for name, df in sources.items()}
    history = first_source(same).select(*key, "source", *WIDE_COLUMNS)
    path = f"{work_dir(spark, 'complete_listing_history')}/history"
    history.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(path)
    return catalog.register_table(spark, "listing_history", path, partitioned=("snapshot_date",),
                                  schema=history.schema).select(*history.columns)


CRAWL_RAW_ZONE_SQL = r"""
WITH u AS (
  SELECT 'wide' AS layout, * FROM (SELECT * EXCLUDE (landed_at) FROM raw_wide_rows)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'narrow', * FROM (SELECT * EXCLUDE (landed_at) FROM raw_narrow_rows)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
a AS (SELECT layout, column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values, count(v) AS n,
             [count(*) FILTER (lower(v) IN ('true', 'false')),
              count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL),
              count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')),
              count(*) FILTER (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL),
              count(*) FILTER (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL), count(v)] AS fits
      FROM u GROUP BY ALL),
t AS (SELECT *, CASE WHEN n = 0 THEN 6 ELSE list_position(list_transform(fits, lambda f: f * 100 >= n * 95), true) END AS k FROM a)
SELECT layout, column_name, (['boolean', 'bigint', 'double', 'date', 'timestamp', 'string'])[k] AS type,
       rows, nulls, distinct_values, n - fits[k] AS misfits FROM t
"""

CORRECT_RAW_CREATED_TIMES_SQL = """
SELECT * EXCLUDE (host_tz, l, b, a, utc) REPLACE (strftime(utc, '%Y-%m-%d %H:%M:%S') AS created_utc),
       CASE WHEN l IS NULL THEN 'unreadable' WHEN host_tz IS NULL THEN 'no_zone' WHEN utc IS NULL THEN 'skipped'
            WHEN b <> a THEN 'repeated' END AS time_problem
FROM (SELECT *, least(b, a) AS utc FROM (
  SELECT * REPLACE (CASE WHEN (b AT TIME ZONE 'UTC') AT TIME ZONE host_tz = l THEN b END AS b,
                    CASE WHEN (a AT TIME ZONE 'UTC') AT TIME ZONE host_tz = l THEN a END AS a) FROM (
    SELECT *, l - (((l - INTERVAL 1 DAY) AT TIME ZONE 'UTC') AT TIME ZONE host_tz - (l - INTERVAL 1 DAY)) AS b,
           l - (((l + INTERVAL 1 DAY) AT TIME ZONE 'UTC') AT TIME ZONE host_tz - (l + INTERVAL 1 DAY)) AS a FROM (
      SELECT r.*, host_tz, CASE WHEN regexp_full_match(created_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                THEN TRY_CAST(created_utc AS TIMESTAMP) END AS l
      FROM raw_wide_rows r LEFT JOIN (SELECT community, host_tz FROM watched_communities
                                      WHERE host_tz IN (SELECT name FROM pg_timezone_names())) w USING (community)))))
"""

_LANDED_SQL = RAW_TYPED_CONVERSION_SQL.replace("raw_wide_rows", f"""(SELECT * FROM ({CORRECT_RAW_CREATED_TIMES_SQL})
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY community, snapshot_date))""")
_NARROW_SQL = """(SELECT source_file, landed_at, community, snapshot_date, title, score, url, num_comments, created AS created_utc,
    NULL::VARCHAR AS author, NULL::VARCHAR AS link_flair_text, NULL::VARCHAR AS upvote_ratio, NULL::VARCHAR AS title_length,
    NULL::VARCHAR AS is_self, NULL::VARCHAR AS total_awards_received, NULL::VARCHAR AS over_18, NULL::VARCHAR AS distinguised,
    NULL::VARCHAR AS subreddit_subscribers FROM raw_narrow_rows)"""
_PAGES_SQL = EXTRACT_LISTINGS_TO_RAW_SQL[:EXTRACT_LISTINGS_TO_RAW_SQL.index("FROM (")] + f"""
FROM (SELECT * FROM ({LISTING_SCAN_SQL}) QUALIFY capture_id = first_value(capture_id) OVER (
        PARTITION BY community, snapshot_date ORDER BY captured_at DESC, capture_id DESC)) WHERE listing_rank <= 50"""

COMPLETE_LISTING_HISTORY_SQL = f"""
WITH s AS (SELECT 1 AS k, 'captures' AS source, * FROM ({EXTRACT_LISTINGS_TO_RAW_SQL})
  UNION ALL BY NAME SELECT 2 AS k, 'pages' AS source, * FROM ({_PAGES_SQL})
  UNION ALL BY NAME SELECT 3 AS k, 'wide' AS source, * EXCLUDE (source_file, landed_at) FROM ({_LANDED_SQL})
  UNION ALL BY NAME SELECT 4 AS k, 'narrow' AS source, * EXCLUDE (source_file, landed_at)
                    FROM ({_LANDED_SQL.replace("raw_wide_rows", _NARROW_SQL)}))
SELECT * REPLACE (NULLIF(title, '') AS title, NULLIF(url, '') AS url, NULLIF(author, '') AS author,
                  NULLIF(link_flair_text, '') AS link_flair_text, NULLIF(distinguised, '') AS distinguised)
FROM s WHERE snapshot_date IS NOT NULL QUALIFY k = min(k) OVER (PARTITION BY community, snapshot_date)
"""
