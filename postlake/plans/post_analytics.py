"""Post- and community-level analytics over the capture log.

A post's identity is its post_id.  Attributes that never change (title,
url, author, flags, flair, creation time) are read from its latest
appearance; measures (score, comments, rank) are aggregated across
appearances.  Per-post state is built with hash aggregates, which combine
partially before the shuffle; top-k lists use ``row_number`` filters, which
Spark turns into group limits applied before the shuffle, so a hot community
never sends more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import functions as PF
from postlake.functions import sql_text as Q
from postlake.operators import captures as C
from postlake.session import materialize, work_dir
from postlake.sources import catalog, commits, tables

DEDUP_SQL = (
    "SELECT * FROM listing_captures "
    "QUALIFY row_number() OVER (PARTITION BY capture_id, listing_rank ORDER BY post_id) = 1"
)
LATEST = Q.LATEST_SQL
EPOCH = Q.EPOCH_UTC


def _epoch(x: str) -> str:
    return Q.sql(EPOCH, x)


def post_attributes(captures: DataFrame, *columns: str) -> DataFrame:
    """One row per post: ``columns`` from its latest appearance and its peak
    score, first snapshot, first capture time and best rank.  Only the named
    columns are read and shuffled."""
    return captures.groupBy("post_id").agg(
        F.max_by(F.struct(*columns), C.appearance_order()).alias("_a"),
        F.max("score").alias("peak_score"),
        F.min("snapshot_date").alias("first_day"),
        F.min("captured_at").alias("first_seen"),
        F.min("listing_rank").alias("best_rank"),
    ).select("post_id", *[F.col("_a")[c].alias(c) for c in columns],
             "peak_score", "first_day", "first_seen", "best_rank")


# ------------------------------------------------------------ post state

LATEST_VALUES = ["community", "title", "url", "author_name", "score", "num_comments", "upvote_ratio",
                 "last_snapshot", "last_captured_at"]


def post_states(captures: DataFrame) -> DataFrame:
    """What ``captures`` tell about each post: its latest values, the appearance
    they come from, the first capture time and the captures that show it."""
    return joined_states(captures.select(
        "post_id", F.struct("community", "title", "url", F.col("author.name").alias("author_name"), "score", "num_comments",
                            "upvote_ratio", F.col("snapshot_date").alias("last_snapshot"),
                            F.col("captured_at").alias("last_captured_at")).alias("latest"),
        C.appearance_order().cast("struct<at:timestamp_ntz,capture:bigint,place:int>").alias("seen"),
        F.col("captured_at").alias("first_captured_at"), F.array("capture_id").alias("captures")))


def joined_states(states: DataFrame) -> DataFrame:
    """Several states of the same posts as one.  The latest appearance wins
    and captures count once, so neither the order of merging nor a repetition matters."""
    return states.groupBy("post_id").agg(
        F.max_by("latest", "seen").alias("latest"), F.max("seen").alias("seen"),
        F.min("first_captured_at").alias("first_captured_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("captures")))).alias("captures"))


def merge_captures(spark: SparkSession, root: str, captures: DataFrame) -> DataFrame:
    """Upsert arriving captures into the post table stored at ``root`` and
    return it.  Only the hash buckets of posts in ``captures`` are rewritten."""
    states = commits.upsert(spark, root, post_states(captures), "post_id", joined_states)
    return states.select("post_id", *[F.col("latest")[c].alias(c) for c in LATEST_VALUES], "first_captured_at",
                         F.size("captures").cast("bigint").alias("times_seen"))


def post_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post with its values from the most recent capture, merged
    into a table that later captures update in place."""
    return merge_captures(spark, f"{work_dir(spark, 'post_latest_state')}/posts", tables.captures(spark, base_dir))


POST_LATEST_STATE_SQL = f"""
WITH l AS ({LATEST}),
a AS (SELECT post_id, min(captured_at) AS f, count(DISTINCT capture_id) AS n FROM listing_captures GROUP BY ALL)
SELECT l.post_id, community, title, url, author.name AS author_name, score, num_comments, upvote_ratio,
       snapshot_date AS last_snapshot, captured_at AS last_captured_at, a.f AS first_captured_at,
       a.n AS times_seen
FROM l JOIN a USING (post_id)
"""


def post_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's life in the listings.

    Copies of a captured position are identical rows, so they change none
    of these aggregates; the capture log is aggregated by post directly."""
    d = tables.captures(spark, base_dir)
    order = F.struct("captured_at", "capture_id", "listing_rank")
    return d.groupBy("post_id").agg(
        F.max_by("community", order).alias("community"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("days_listed"),
        F.count_distinct("capture_id").alias("captures"),
        F.min("listing_rank").alias("best_rank"),
        F.max("score").alias("max_score"),
        F.max("num_comments").alias("max_comments"),
        (F.max_by("score", order) - F.min_by("score", order)).alias("score_gain"),
    )


POST_TRAJECTORY_SQL = f"""
WITH d AS ({DEDUP_SQL})
SELECT post_id, arg_max(community, (captured_at, capture_id, listing_rank)) AS community,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT snapshot_date) AS days_listed, count(DISTINCT capture_id) AS captures,
       min(listing_rank) AS best_rank, max(score) AS max_score, max(num_comments) AS max_comments,
       arg_max(score, (captured_at, capture_id, listing_rank))
         - arg_min(score, (captured_at, capture_id, listing_rank)) AS score_gain
FROM d GROUP BY post_id
"""


def post_daily_fact(spark: SparkSession, base_dir: str,
                    warehouse_url: str | None = "jdbc:derby:memory:postlake_warehouse;create=true",
                    warehouse_table: str = "POST_DAILY_FACT") -> DataFrame:
    """Warehouse fact table: one row per post and day with end-of-day metrics,
    written partitioned by snapshot_date, registered, and loaded into the
    warehouse table over JDBC (skipped when ``warehouse_url`` is None).
    Copies are identical rows and change none of the aggregates, so no
    separate deduplication pass is needed."""
    d = tables.captures(spark, base_dir)
    payload = ["community", "score", "num_comments", "upvote_ratio", "listing_rank", "author"]
    fact = d.groupBy("post_id", "snapshot_date").agg(
        F.max_by(F.struct(*payload), C.appearance_order()).alias("_l"),
        F.min("listing_rank").alias("best_rank"),
        F.count_distinct("capture_id").alias("captures"),
    ).select("post_id", "snapshot_date", F.col("_l.community").alias("community"),
             PF.author_name(F.col("_l.author")).alias("author_name"),
             F.col("_l.score").alias("score"), F.col("_l.num_comments").alias("num_comments"),
             F.col("_l.upvote_ratio").alias("upvote_ratio"),
             F.col("_l.listing_rank").alias("last_rank"), "best_rank", "captures")
    out = f"{work_dir(spark, 'post_daily_fact')}/fact"
    fact.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(out)
    t = catalog.register_table(spark, "post_daily_fact", out, partitioned=("snapshot_date",),
                               schema=fact.schema)
    if warehouse_url:
        from postlake.sources.warehouse import load_warehouse
        load_warehouse(t, warehouse_url, warehouse_table)
    return t.select("post_id", "snapshot_date", "community", "author_name", "score", "num_comments",
                    "upvote_ratio", "last_rank", "best_rank", "captures")


POST_DAILY_FACT_SQL = f"""
WITH d AS ({DEDUP_SQL}),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY post_id, snapshot_date
        ORDER BY captured_at DESC, capture_id DESC, listing_rank ASC) = 1),
a AS (SELECT post_id, snapshot_date, min(listing_rank) AS best_rank,
             count(DISTINCT capture_id) AS captures FROM d GROUP BY ALL)
SELECT post_id, snapshot_date, community, {Q.sql(Q.AUTHOR, 'author')} AS author_name, score, num_comments,
       upvote_ratio, listing_rank AS last_rank, best_rank, captures
FROM l JOIN a USING (post_id, snapshot_date)
"""


# ------------------------------------------------------------ daily listing

def daily_community_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and engagement of each community-day's top-50 listing."""
    listing = C.daily_listing(tables.captures(spark, base_dir), tables.runs(spark, base_dir))
    return listing.groupBy("community", "snapshot_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.avg("score").alias("avg_score"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY score)").cast("bigint").alias("median_score"),
        F.sum("num_comments").alias("total_comments"),
        F.avg(F.col("is_self").cast("double")).alias("self_share"),
        F.count(F.when(F.col("over_18"), 1)).alias("adult_posts"),
        F.count(F.when(F.col("author.name").isNull(), 1)).alias("no_author"),
        F.count("link_flair_text").alias("flaired"),
        F.max("subreddit_subscribers").alias("subscribers"),
    )


DAILY_COMMUNITY_STATS_SQL = f"""
WITH d AS ({Q.DAILY_LISTING_SQL})
SELECT community, snapshot_date, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts,
       avg(score) AS avg_score,
       list_sort(list(score))[CAST(greatest(ceil(0.5 * count(*)), 1) AS INTEGER)] AS median_score,
       sum(num_comments) AS total_comments, avg(CAST(is_self AS DOUBLE)) AS self_share,
       count(*) FILTER (WHERE over_18) AS adult_posts,
       count(*) FILTER (WHERE author.name IS NULL) AS no_author,
       count(link_flair_text) AS flaired, max(subreddit_subscribers) AS subscribers
FROM d GROUP BY ALL
"""


def daily_top_posts_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-scoring posts of each community-day's top-50 listing."""
    listing = C.daily_listing(tables.captures(spark, base_dir), tables.runs(spark, base_dir))
    once = listing.groupBy("community", "snapshot_date", "post_id").agg(
        F.min_by(F.struct("title", "score", "num_comments"), F.col("listing_rank")).alias("_p"),
        F.min("listing_rank").alias("listing_rank"))
    w = Window.partitionBy("community", "snapshot_date").orderBy(
        F.col("_p.score").desc(), F.col("listing_rank").asc())
    return once.withColumn("position", F.row_number().over(w)).where(F.col("position") <= 5).select(
        "community", "snapshot_date", F.col("position").cast("int").alias("position"), "post_id",
        F.col("_p.title").alias("title"), F.col("_p.score").alias("score"),
        F.col("_p.num_comments").alias("num_comments"), "listing_rank")


DAILY_TOP_POSTS_BY_SCORE_SQL = f"""
WITH d AS ({Q.DAILY_LISTING_SQL}),
o AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY community, snapshot_date, post_id
                                                  ORDER BY listing_rank) = 1)
SELECT community, snapshot_date,
       CAST(row_number() OVER (PARTITION BY community, snapshot_date ORDER BY score DESC, listing_rank) AS INTEGER) AS position,
       post_id, title, score, num_comments, listing_rank
FROM o QUALIFY position <= 5
"""


def listing_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts entering and leaving each community's daily top-50 listing.

    Each day's set is compared with the previous day's set by re-keying the
    previous set to the next day and grouping, so no per-community state is
    gathered in one place."""
    listing = C.daily_listing(tables.captures(spark, base_dir), tables.runs(spark, base_dir))
    sets = materialize(listing.select("community", "snapshot_date", "post_id").distinct())
    days = sets.select("community", "snapshot_date").distinct()
    w = Window.partitionBy("community").orderBy("snapshot_date")
    days = days.withColumn("prev_date", F.lag("snapshot_date").over(w)).where(F.col("prev_date").isNotNull())
    cur = sets.withColumn("_cur", F.lit(1)).withColumn("_prev", F.lit(0))
    prev = (sets.withColumnRenamed("snapshot_date", "prev_date")
            .join(days, ["community", "prev_date"])
            .select("community", "snapshot_date", "post_id", F.lit(0).alias("_cur"), F.lit(1).alias("_prev")))
    marks = cur.unionByName(prev).groupBy("community", "snapshot_date", "post_id").agg(
        F.max("_cur").alias("c"), F.max("_prev").alias("p"))
    counts = marks.groupBy("community", "snapshot_date").agg(
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 0), 1).otherwise(0)).cast("bigint").alias("entered"),
        F.sum(F.when((F.col("c") == 0) & (F.col("p") == 1), 1).otherwise(0)).cast("bigint").alias("left"),
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 1), 1).otherwise(0)).cast("bigint").alias("kept"),
        F.sum("c").alias("_size"))
    return days.join(counts, ["community", "snapshot_date"]).select(
        "community", "snapshot_date", "prev_date", "entered", "left", "kept",
        (F.col("entered") / F.col("_size")).alias("churn"))


LISTING_CHURN_SQL = f"""
WITH d AS ({Q.DAILY_LISTING_SQL}),
s AS (SELECT DISTINCT community, snapshot_date, post_id FROM d),
days AS (SELECT community, snapshot_date,
                lag(snapshot_date) OVER (PARTITION BY community ORDER BY snapshot_date) AS prev_date
         FROM (SELECT DISTINCT community, snapshot_date FROM s))
SELECT *, CAST(entered AS DOUBLE) / size AS churn FROM (
SELECT k.community, k.snapshot_date, k.prev_date,
  (SELECT count(*) FROM s c WHERE c.community = k.community AND c.snapshot_date = k.snapshot_date
     AND c.post_id NOT IN (SELECT post_id FROM s p WHERE p.community = k.community AND p.snapshot_date = k.prev_date)) AS entered,
  (SELECT count(*) FROM s p WHERE p.community = k.community AND p.snapshot_date = k.prev_date
     AND p.post_id NOT IN (SELECT post_id FROM s c WHERE c.community = k.community AND c.snapshot_date = k.snapshot_date)) AS "left",
  (SELECT count(*) FROM s c WHERE c.community = k.community AND c.snapshot_date = k.snapshot_date
     AND c.post_id IN (SELECT post_id FROM s p WHERE p.community = k.community AND p.snapshot_date = k.prev_date)) AS kept,
  (SELECT count(*) FROM s c WHERE c.community = k.community AND c.snapshot_date = k.snapshot_date) AS size
FROM days k WHERE k.prev_date IS NOT NULL)
"""


# ------------------------------------------------------------ movement

def rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of rank and score of a post since its previous appearance.

    Per (post, capture) the smallest rank and that row's values are taken
    with one aggregate; identical copies do not affect it."""
    d = tables.captures(spark, base_dir)
    per = d.groupBy("post_id", "capture_id").agg(
        F.min_by(F.struct("score", "captured_at", "community"), F.col("listing_rank")).alias("_a"),
        F.min("listing_rank").alias("rank"))
    per = per.select("post_id", "capture_id", "rank", "_a.*")
    w = Window.partitionBy("post_id").orderBy("captured_at", "capture_id")
    prev = per.select(
        "*",
        F.lag("rank").over(w).alias("prev_rank"),
        F.lag("score").over(w).alias("_ps"),
        F.lag("captured_at").over(w).alias("_pt"))
    return prev.where(F.col("prev_rank").isNotNull()).select(
        "post_id", "capture_id", "community", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
        (F.col("score") - F.col("_ps")).alias("score_change"),
        PF.hours_between("_pt", "captured_at").alias("hours"))


RANK_MOVEMENT_SQL = f"""
WITH d AS ({DEDUP_SQL}),
p AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY post_id, capture_id ORDER BY listing_rank) = 1),
q AS (SELECT post_id, capture_id, community, listing_rank AS rank, score, captured_at,
             lag(listing_rank) OVER w AS prev_rank, lag(score) OVER w AS ps, lag(captured_at) OVER w AS pt
      FROM p WINDOW w AS (PARTITION BY post_id ORDER BY captured_at, capture_id))
SELECT post_id, capture_id, community, rank, prev_rank, prev_rank - rank AS rank_change,
       score - ps AS score_change, (epoch_us(captured_at) - epoch_us(pt)) / 3.6e9 AS hours
FROM q WHERE prev_rank IS NOT NULL
"""


def listing_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive days a post stayed listed (gaps and islands)."""
    cap = tables.captures(spark, base_dir)
    days = cap.groupBy("post_id", "snapshot_date").agg(
        F.min("listing_rank").alias("_best"), F.max("community").alias("community"))
    w = Window.partitionBy("post_id").orderBy("snapshot_date")
    island = days.withColumn("_g", F.date_sub("snapshot_date", F.row_number().over(w).cast("int")))
    return island.groupBy("post_id", "_g").agg(
        F.max("community").alias("community"),
        F.min("snapshot_date").alias("streak_start"),
        F.max("snapshot_date").alias("streak_end"),
        F.min("_best").alias("best_rank"),
    ).select("post_id", "community", "streak_start", "streak_end",
             (F.datediff("streak_end", "streak_start") + 1).alias("days"), "best_rank")


LISTING_STREAKS_SQL = """
WITH d AS (SELECT post_id, snapshot_date, min(listing_rank) AS b, max(community) AS community
           FROM listing_captures GROUP BY ALL),
g AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY post_id ORDER BY snapshot_date) AS INTEGER) AS grp FROM d)
SELECT post_id, max(community) AS community, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 AS INTEGER) AS days, min(b) AS best_rank
FROM g GROUP BY post_id, grp
"""


def rank_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of listing rank and score per capture."""
    d = C.dedup_captures(tables.captures(spark, base_dir))
    by_rank = Window.partitionBy("capture_id").orderBy("listing_rank")
    by_score = Window.partitionBy("capture_id").orderBy("score")
    ties = Window.partitionBy("capture_id", "score")
    whole = Window.partitionBy("capture_id")
    # Equal scores have no correlation: such a listing gives corr() no pairs, since it would divide by zero.
    differ = F.min("score").over(whole) != F.max("score").over(whole)
    ranked = d.select(
        "capture_id", "community", "snapshot_date",
        F.when(differ, F.row_number().over(by_rank).cast("double")).alias("_rr"),
        (F.rank().over(by_score) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).alias("_sr"))
    per = ranked.groupBy("capture_id").agg(
        F.max("community").alias("community"), F.max("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("n"), F.corr("_rr", "_sr").alias("rho"))
    return per.where(F.col("n") >= 3).select("capture_id", "community", "snapshot_date", "n", "rho")


RANK_SCORE_CORRELATION_SQL = f"""
WITH d AS ({DEDUP_SQL}),
r AS (SELECT capture_id, community, snapshot_date, score,
             CAST(row_number() OVER (PARTITION BY capture_id ORDER BY listing_rank) AS DOUBLE) AS rr,
             rank() OVER (PARTITION BY capture_id ORDER BY score)
               + (count(*) OVER (PARTITION BY capture_id, score) - 1) / 2.0 AS sr
      FROM d)
SELECT capture_id, max(community) AS community, max(snapshot_date) AS snapshot_date, count(*) AS n,
       CASE WHEN min(score) <> max(score) THEN corr(rr, sr) END AS rho
FROM r GROUP BY capture_id HAVING count(*) >= 3
"""


def post_score_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and comments gained per hour between each post's first and
    latest appearance (ordered by captured_at, capture_id, then the smaller
    rank first), for spotting fast risers; null rates for a post seen at a
    single capture time."""
    cap = tables.captures(spark, base_dir)
    order = F.struct("captured_at", "capture_id", -F.col("listing_rank"))
    first_order = F.struct("captured_at", "capture_id", "listing_rank")
    vals = F.struct("score", "num_comments", "captured_at")
    per = cap.groupBy("post_id").agg(
        F.max_by("community", order).alias("community"),
        F.min_by(vals, first_order).alias("_f"),
        F.max_by(vals, order).alias("_l"))
    hours = PF.hours_between("_f.captured_at", "_l.captured_at")
    return per.select(
        "post_id", "community", F.col("_f.captured_at").alias("first_captured_at"),
        F.col("_l.captured_at").alias("last_captured_at"), hours.alias("hours"),
        (F.col("_l.score") - F.col("_f.score")).alias("score_gain"),
        (F.col("_l.num_comments") - F.col("_f.num_comments")).alias("comments_gain"),
        F.when(hours > 0, (F.col("_l.score") - F.col("_f.score")) / hours).alias("score_per_hour"),
        F.when(hours > 0, (F.col("_l.num_comments") - F.col("_f.num_comments")) / hours)
        .alias("comments_per_hour"))


POST_SCORE_VELOCITY_SQL = f"""
WITH l AS ({LATEST}),
f AS (SELECT * FROM listing_captures QUALIFY row_number() OVER (PARTITION BY post_id
        ORDER BY captured_at, capture_id, listing_rank) = 1)
SELECT l.post_id, l.community, f.captured_at AS first_captured_at, l.captured_at AS last_captured_at,
       (epoch_us(l.captured_at) - epoch_us(f.captured_at)) / 3.6e9 AS hours,
       l.score - f.score AS score_gain, l.num_comments - f.num_comments AS comments_gain,
       CASE WHEN l.captured_at > f.captured_at
            THEN (l.score - f.score) / ((epoch_us(l.captured_at) - epoch_us(f.captured_at)) / 3.6e9) END AS score_per_hour,
       CASE WHEN l.captured_at > f.captured_at
            THEN (l.num_comments - f.num_comments) / ((epoch_us(l.captured_at) - epoch_us(f.captured_at)) / 3.6e9) END AS comments_per_hour
FROM l JOIN f USING (post_id)
"""


def flair_daily_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each flair, trimmed and lower-cased, in every community's
    daily listing.  Posts without a flair are a group of their own."""
    listing = C.daily_listing(tables.captures(spark, base_dir), tables.runs(spark, base_dir))
    day = ["community", "snapshot_date"]
    # A post shown twice counts at its better rank; everything below keeps the listing's partitioning.
    posts = listing.groupBy(*day, "post_id").agg(F.min_by(F.struct("link_flair_text"), "listing_rank").alias("_p"))
    flair = F.lower(PF.trim_white_space(F.col("_p.link_flair_text")))
    counts = posts.groupBy(*day, flair.alias("flair")).agg(F.count("*").alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy(*day)))


FLAIR_DAILY_SHARE_SQL = """
WITH l AS (SELECT * FROM (__LISTING__) QUALIFY row_number() OVER (PARTITION BY capture_id, post_id ORDER BY listing_rank) = 1),
f AS (SELECT community, snapshot_date, __FLAIR__ AS flair, count(*) AS posts FROM l GROUP BY ALL)
SELECT *, posts / sum(posts) OVER (PARTITION BY community, snapshot_date) AS share FROM f
""".replace("__LISTING__", Q.DAILY_LISTING_SQL).replace("__FLAIR__", Q.sql(Q.LOWER, Q.sql(Q.TRIM_WHITE_SPACE, "link_flair_text")))
