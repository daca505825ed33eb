"""Jobs over the capture log: listing selection, flattening, deduplication,
run reconciliation and data-quality reports.

Each job has a reference query in SQL (``*_SQL``) over the same tables; the
tests run it in DuckDB and compare results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import functions as PF
from postlake.functions import sql_text as Q
from postlake.operators import captures as C
from postlake.session import work_dir
from postlake.sources import catalog, tables

ASCII_WS = PF.ASCII_WS
DEDUP_SQL = (
    "SELECT * FROM listing_captures "
    "QUALIFY row_number() OVER (PARTITION BY capture_id, listing_rank ORDER BY post_id) = 1"
)


def listing_top_n(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """First n posts of every captured listing in the source's own order."""
    top = C.top_n(tables.captures(spark, base_dir), n)
    return top.select("capture_id", "listing_rank", "post_id", "community", "snapshot_date", "score")


LISTING_TOP_N_SQL = f"""
WITH d AS ({DEDUP_SQL})
SELECT capture_id, listing_rank, post_id, community, snapshot_date, score FROM d
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY listing_rank) <= 50
"""


def project_posts(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Captured posts flattened to the 14 post columns, one row per position."""
    d = C.dedup_captures(tables.captures(spark, base_dir))
    return C.project_posts(d, tz=tz, keep=("capture_id", "listing_rank"))


PROJECT_POSTS_SQL = f"""
WITH d AS ({DEDUP_SQL})
SELECT capture_id, listing_rank, title, score, url, {Q.sql(Q.AUTHOR, 'author')} AS author,
       num_comments, {Q.sql(Q.EPOCH_UTC, 'created_utc')} AS created_utc, link_flair_text,
       upvote_ratio, CAST(length(title) AS INTEGER) AS title_length, is_self,
       total_awards_received, over_18, distinguished AS distinguised, subreddit_subscribers
FROM d
"""


def capture_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured listings without re-uploaded copies, written partitioned by
    snapshot_date and read back."""
    d = C.dedup_captures(tables.captures(spark, base_dir))
    out = f"{work_dir(spark, 'capture_dedup')}/captures"
    d.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*tables.captures(spark, base_dir).columns)


CAPTURE_DEDUP_SQL = f"SELECT * FROM ({DEDUP_SQL})"


def minmax_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every captured post's score scaled to [0, 1] within its capture."""
    d = C.dedup_captures(tables.captures(spark, base_dir))
    from postlake.operators.curate import normalize_within
    out = normalize_within(d, ["capture_id"], parse=False)
    return out.select("capture_id", "listing_rank", "score", "score_normalized")


MINMAX_NORMALIZE_SQL = f"""
WITH d AS ({DEDUP_SQL}),
b AS (SELECT *, min(score) OVER (PARTITION BY capture_id) lo,
             max(score) OVER (PARTITION BY capture_id) hi FROM d)
SELECT capture_id, listing_rank, score,
       CASE WHEN hi <> lo THEN CAST(score - lo AS DOUBLE) / (hi - lo) END AS score_normalized
FROM b
"""


def local_created_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post creation time in UTC and in the extracting host's zone."""
    cap = tables.captures(spark, base_dir)
    posts = cap.groupBy("post_id").agg(F.max("created_utc").alias("created_utc"))
    runs = tables.runs(spark, base_dir).select("capture_id", "host_tz")
    host = (
        cap.select("post_id", "capture_id", "captured_at")
        .join(runs, "capture_id")
        .groupBy("post_id")
        .agg(F.max_by("host_tz", F.struct("captured_at", "capture_id")).alias("host_tz"))
    )
    out = posts.join(host, "post_id", "left")
    utc = PF.epoch_to_timestamp("created_utc")
    return out.select(
        "post_id",
        utc.alias("created_at_utc"),
        "host_tz",
        F.when(F.col("host_tz").isNotNull(), PF.epoch_to_timestamp("created_utc", F.col("host_tz")))
        .alias("created_at_local"),
    )


LOCAL_CREATED_TIME_SQL = f"""
WITH p AS (SELECT post_id, max(created_utc) AS c FROM listing_captures GROUP BY post_id),
t AS (SELECT l.post_id, r.host_tz FROM listing_captures l JOIN capture_runs r USING (capture_id)
      QUALIFY row_number() OVER (PARTITION BY l.post_id ORDER BY l.captured_at DESC, l.capture_id DESC) = 1)
SELECT p.post_id, {Q.sql(Q.EPOCH_UTC, 'p.c')} AS created_at_utc, t.host_tz,
       CASE WHEN t.host_tz IS NOT NULL
            THEN timezone(t.host_tz, timezone('UTC', {Q.sql(Q.EPOCH_UTC, 'p.c')})) END AS created_at_local
FROM p LEFT JOIN t USING (post_id)
"""


def authoritative_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capture that counts for each community-day: latest succeeded run."""
    runs = tables.runs(spark, base_dir)
    chosen = C.authoritative_captures(runs)
    stats = runs.groupBy("community", "snapshot_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") != C.SUCCEEDED, 1)).alias("failed_attempts"),
    )
    sizes = tables.captures(spark, base_dir).groupBy("capture_id").agg(
        F.count_distinct("listing_rank").alias("rows"))
    out = chosen.join(stats, ["community", "snapshot_date"]).join(sizes, "capture_id", "left")
    return out.select(
        "community", "snapshot_date", "capture_id", "attempts", "failed_attempts",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.to_date("started_at") > F.col("snapshot_date")).alias("late"),
    )


AUTHORITATIVE_CAPTURE_SQL = """
WITH c AS (SELECT community, snapshot_date, capture_id, started_at FROM capture_runs
           WHERE status = 'succeeded'
           QUALIFY row_number() OVER (PARTITION BY community, snapshot_date
                                      ORDER BY started_at DESC, capture_id DESC) = 1),
s AS (SELECT community, snapshot_date, count(*) AS attempts,
             count(*) FILTER (WHERE status <> 'succeeded') AS failed_attempts
      FROM capture_runs GROUP BY ALL),
z AS (SELECT capture_id, count(DISTINCT listing_rank) AS n FROM listing_captures GROUP BY ALL)
SELECT c.community, c.snapshot_date, c.capture_id, s.attempts, s.failed_attempts,
       coalesce(z.n, 0) AS rows, CAST(c.started_at AS DATE) > c.snapshot_date AS late
FROM c JOIN s USING (community, snapshot_date) LEFT JOIN z USING (capture_id)
"""


def capture_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported against captured rows per capture_id, with orphans."""
    runs = tables.runs(spark, base_dir).select("capture_id", "status", "reported_count")
    cap = tables.captures(spark, base_dir).groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_distinct("listing_rank").alias("captured_rows"),
        F.count_distinct("post_id").alias("_posts"),
    )
    j = runs.withColumn("_r", F.lit(True)).join(cap.withColumn("_c", F.lit(True)), "capture_id", "full")
    captured = F.coalesce("captured_rows", F.lit(0))
    verdict = (
        F.when(F.col("_r").isNull(), "orphan_capture")
        .when((F.col("status") == C.SUCCEEDED) & (captured == 0), "missing_rows")
        .when(F.col("reported_count").isNotNull() & (F.col("reported_count") != captured), "count_mismatch")
        .otherwise("ok")
    )
    return j.select(
        "capture_id",
        F.col("_r").isNotNull().alias("in_runs"),
        F.col("_c").isNotNull().alias("in_captures"),
        "status", "reported_count",
        captured.alias("captured_rows"),
        F.coalesce(F.col("_all") - F.col("captured_rows"), F.lit(0)).alias("copies"),
        F.coalesce(F.col("captured_rows") - F.col("_posts"), F.lit(0)).alias("repeated_posts"),
        verdict.alias("verdict"),
    )


CAPTURE_RECONCILIATION_SQL = """
WITH r AS (SELECT capture_id, status, reported_count FROM capture_runs),
c AS (SELECT capture_id, count(*) AS a, count(DISTINCT listing_rank) AS n,
             count(DISTINCT post_id) AS p FROM listing_captures GROUP BY capture_id)
SELECT coalesce(r.capture_id, c.capture_id) AS capture_id,
       r.capture_id IS NOT NULL AS in_runs, c.capture_id IS NOT NULL AS in_captures,
       r.status, r.reported_count, coalesce(c.n, 0) AS captured_rows,
       coalesce(c.a - c.n, 0) AS copies, coalesce(c.n - c.p, 0) AS repeated_posts,
       CASE WHEN r.capture_id IS NULL THEN 'orphan_capture'
            WHEN r.status = 'succeeded' AND coalesce(c.n, 0) = 0 THEN 'missing_rows'
            WHEN r.reported_count IS NOT NULL AND r.reported_count <> coalesce(c.n, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM r FULL OUTER JOIN c ON r.capture_id = c.capture_id
"""


def late_capture_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures that ran one or more days after their snapshot day."""
    per = tables.captures(spark, base_dir).groupBy("capture_id").agg(
        F.min("captured_at").alias("captured_at"),
        F.max("community").alias("community"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.count_distinct("listing_rank").alias("rows"),
    )
    delay = F.datediff(F.to_date("captured_at"), F.col("snapshot_date"))
    return per.select("capture_id", "community", "snapshot_date", "captured_at",
                      delay.cast("int").alias("delay_days"), "rows").where(F.col("delay_days") >= 1)


LATE_CAPTURE_REPORT_SQL = """
WITH p AS (SELECT capture_id, min(captured_at) AS captured_at, max(community) AS community,
                  max(snapshot_date) AS snapshot_date, count(DISTINCT listing_rank) AS rows
           FROM listing_captures GROUP BY capture_id)
SELECT capture_id, community, snapshot_date, captured_at,
       CAST(date_diff('day', snapshot_date, CAST(captured_at AS DATE)) AS INTEGER) AS delay_days, rows
FROM p WHERE date_diff('day', snapshot_date, CAST(captured_at AS DATE)) >= 1
"""


def capture_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reliability of the extraction job per community."""
    runs = tables.runs(spark, base_dir)
    ok = F.col("status") == C.SUCCEEDED
    secs = F.when(F.col("finished_at").isNotNull(), PF.seconds_between("started_at", "finished_at"))
    per = runs.groupBy("community").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "timed_out", 1)).alias("timed_out"),
        F.max("attempt").alias("max_attempt"),
        F.avg(secs).alias("avg_seconds"),
        F.count_distinct(F.lower(F.trim("listing_kind"))).alias("kind_variants"),
    )
    days = (
        runs.groupBy("community", "snapshot_date").agg(F.max(ok.cast("int")).alias("_ok"))
        .groupBy("community").agg(
            F.count(F.lit(1)).alias("days"),
            F.count(F.when(F.col("_ok") == 0, 1)).alias("days_without_success"),
        )
    )
    return per.join(days, "community").select(
        "community", "runs", "succeeded", "failed", "timed_out", "days", "days_without_success",
        "max_attempt", "avg_seconds", "kind_variants")


CAPTURE_RUN_SUMMARY_SQL = """
WITH d AS (SELECT community, snapshot_date, bool_or(status = 'succeeded') AS ok
           FROM capture_runs GROUP BY ALL),
dd AS (SELECT community, count(*) AS days, count(*) FILTER (WHERE NOT ok) AS days_without_success
       FROM d GROUP BY ALL)
SELECT community, count(*) AS runs,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'timed_out') AS timed_out,
       any_value(dd.days) AS days, any_value(dd.days_without_success) AS days_without_success,
       max(attempt) AS max_attempt,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       count(DISTINCT lower(trim(listing_kind))) AS kind_variants
FROM capture_runs JOIN dd USING (community) GROUP BY community
"""


def missing_snapshot_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without a succeeded capture inside each enabled community's span."""
    runs = tables.runs(spark, base_dir)
    enabled = tables.watched(spark, base_dir).where(F.col("enabled")).select("community")
    ok = runs.where(F.col("status") == C.SUCCEEDED)
    span = ok.join(enabled, "community", "left_semi").groupBy("community").agg(
        F.min("snapshot_date").alias("_lo"), F.max("snapshot_date").alias("_hi"))
    days = span.select("community", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    ok_days = ok.select("community", F.col("snapshot_date").alias("day")).distinct()
    any_days = runs.select("community", F.col("snapshot_date").alias("day")).distinct() \
        .withColumn("had_attempt", F.lit(True))
    missing = days.join(ok_days, ["community", "day"], "left_anti")
    return missing.join(any_days, ["community", "day"], "left").select(
        "community", "day", F.coalesce("had_attempt", F.lit(False)).alias("had_attempt"))


MISSING_SNAPSHOT_DAYS_SQL = """
WITH ok AS (SELECT * FROM capture_runs WHERE status = 'succeeded'),
s AS (SELECT community, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM ok
      WHERE community IN (SELECT community FROM watched_communities WHERE enabled) GROUP BY ALL),
d AS (SELECT community, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT community, day,
       EXISTS (SELECT 1 FROM capture_runs r WHERE r.community = d.community AND r.snapshot_date = d.day) AS had_attempt
FROM d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.community = d.community AND ok.snapshot_date = d.day)
"""


def listing_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures whose ranks have gaps or show a post more than once."""
    d = C.dedup_captures(tables.captures(spark, base_dir))
    per = d.groupBy("capture_id").agg(
        F.max("community").alias("community"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("ranks"),
        F.max("listing_rank").alias("max_rank"),
        F.count_distinct("post_id").alias("posts"),
    )
    return per.where((F.col("max_rank") > F.col("ranks")) | (F.col("posts") < F.col("ranks"))).select(
        "capture_id", "community", "snapshot_date", "ranks", "max_rank", "posts",
        (F.col("ranks") - F.col("posts")).alias("repeated"))


LISTING_ANOMALIES_SQL = f"""
WITH d AS ({DEDUP_SQL}),
p AS (SELECT capture_id, max(community) AS community, max(snapshot_date) AS snapshot_date,
             count(*) AS ranks, max(listing_rank) AS max_rank, count(DISTINCT post_id) AS posts
      FROM d GROUP BY capture_id)
SELECT *, ranks - posts AS repeated FROM p WHERE max_rank > ranks OR posts < ranks
"""


def config_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured communities against the communities seen in runs and captures."""
    w = tables.watched(spark, base_dir)
    runs = tables.runs(spark, base_dir)
    cap = tables.captures(spark, base_dir)
    names = (w.select("community").union(runs.select("community"))
             .union(cap.select("community")).distinct())
    conf = w.select("community", F.lit(True).alias("configured"), "enabled", "post_limit",
                    (F.lower(F.trim("listing_kind")) == "hot").alias("kind_ok"))
    r = runs.groupBy("community").agg(F.count(F.lit(1)).alias("runs"),
                                      F.max("requested_limit").alias("max_requested"))
    c = cap.groupBy("community").agg(F.count(F.lit(1)).alias("captured_rows"))
    out = names.join(conf, "community", "left").join(r, "community", "left").join(c, "community", "left")
    return out.select(
        "community", F.coalesce("configured", F.lit(False)).alias("configured"), "enabled",
        "post_limit", "kind_ok", F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("captured_rows", F.lit(0)).alias("captured_rows"), "max_requested",
        (F.col("max_requested").isNotNull() & F.col("post_limit").isNotNull()
         & (F.col("max_requested") != F.col("post_limit"))).alias("limit_mismatch"))


CONFIG_COVERAGE_SQL = """
WITH n AS (SELECT community FROM watched_communities UNION SELECT community FROM capture_runs
           UNION SELECT community FROM listing_captures),
r AS (SELECT community, count(*) AS runs, max(requested_limit) AS mx FROM capture_runs GROUP BY ALL),
c AS (SELECT community, count(*) AS k FROM listing_captures GROUP BY ALL)
SELECT n.community, w.community IS NOT NULL AS configured, w.enabled, w.post_limit,
       lower(trim(w.listing_kind)) = 'hot' AS kind_ok, coalesce(r.runs, 0) AS runs,
       coalesce(c.k, 0) AS captured_rows, r.mx AS max_requested,
       coalesce(r.mx IS NOT NULL AND w.post_limit IS NOT NULL AND r.mx <> w.post_limit, false) AS limit_mismatch
FROM n LEFT JOIN watched_communities w USING (community) LEFT JOIN r USING (community)
LEFT JOIN c USING (community)
"""


def validation_reason(df: DataFrame) -> DataFrame:
    """Append ``reason``: the first failing rule of a captured row, or null."""
    blank = F.regexp_replace("title", rf"^{ASCII_WS}+|{ASCII_WS}+\z", "") == ""
    captured_secs = F.timestamp_diff("MICROSECOND", F.expr(PF.EPOCH), F.col("captured_at")) / 1e6
    copy_no = F.row_number().over(Window.partitionBy("capture_id", "listing_rank").orderBy("post_id"))
    reason = (
        F.when(F.col("title").isNull() | blank, "no_title")
        .when(F.col("url").isNull(), "no_url")
        .when((F.col("upvote_ratio") < 0) | (F.col("upvote_ratio") > 1), "bad_ratio")
        .when(F.col("listing_rank") < 1, "bad_rank")
        .when(F.col("created_utc") > captured_secs, "created_after_capture")
        .when(copy_no > 1, "duplicate")
    )
    return df.withColumn("reason", reason)


def capture_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split captured rows into a clean table and a quarantine with reasons.

    One write partitioned by outcome gives both tables; each is registered
    in the catalog over its partition folder."""
    checked = validation_reason(tables.captures(spark, base_dir))
    out = f"{work_dir(spark, 'capture_validation')}/validated"
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    back = spark.read.parquet(out)
    fs_clean = f"{out}/outcome=clean"
    fs_quarantine = f"{out}/outcome=quarantine"
    from postlake.session import FileSystem
    fs = FileSystem(spark, out)
    if fs.exists(fs_clean):
        catalog.register_table(spark, "captures_clean", fs_clean)
    if fs.exists(fs_quarantine):
        catalog.register_table(spark, "captures_quarantine", fs_quarantine)
    return back.select("capture_id", "listing_rank", "post_id", "reason")


CAPTURE_VALIDATION_QUARANTINE_SQL = """
SELECT capture_id, listing_rank, post_id,
  CASE WHEN title IS NULL OR regexp_replace(title, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g') = '' THEN 'no_title'
       WHEN url IS NULL THEN 'no_url'
       WHEN upvote_ratio < 0 OR upvote_ratio > 1 THEN 'bad_ratio'
       WHEN listing_rank < 1 THEN 'bad_rank'
       WHEN created_utc > epoch_us(captured_at) / 1e6 THEN 'created_after_capture'
       WHEN row_number() OVER (PARTITION BY capture_id, listing_rank ORDER BY post_id) > 1 THEN 'duplicate'
  END AS reason
FROM listing_captures
"""
