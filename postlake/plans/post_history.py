"""The history of posts over all sources: captured listings and delivered pages.

Three jobs work on it: a dimension table of post versions, the erasure of
deleted accounts, and subtotals of engagement for business reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions import author_name, month_start
from postlake.operators import captures as C
from postlake.session import saved, work_dir
from postlake.sources import commits, tables
from postlake.sources.pages import scan_pages, unreadable

# Values whose change makes a new version of a post.
TRACKED = ["community", "title", "url", "author", "link_flair_text", "over_18", "distinguished"]
# So many names of deleted accounts, some 20 MB, are sent to every task.
FEW_NAMES = 500_000


def listing_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of all delivered listing pages; deliveries that cannot be read go to a quarantine table."""
    responses = tables.responses(spark, base_dir)
    unreadable(responses).write.parquet(f"{work_dir(spark, 'listing_scan')}/quarantine")
    return scan_pages(responses)


def captured_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of captured listings and of delivered pages together."""
    return tables.captures(spark, base_dir).unionByName(scan_pages(tables.responses(spark, base_dir)))


# ------------------------------------------------------------ dimension

def post_versions(captures: DataFrame) -> DataFrame:
    """One row per version of each post: its tracked values and ``seen``, the
    appearances that show them (time, capture and negated rank), in order.

    A version is a run of successive appearances with the same values."""
    values = [author_name("author").alias(c) if c == "author" else F.col(c) for c in TRACKED]
    return joined_versions(captures.select("post_id", *values, F.array(C.appearance_order().cast(
        "struct<at:timestamp_ntz,capture:bigint,place:int>")).alias("seen")))


def joined_versions(versions: DataFrame) -> DataFrame:
    """Versions of the same posts from several loads as one history.

    All appearances are laid out again, so an older capture that comes late splits or extends
    past versions, and one that is loaded twice changes nothing."""
    each = versions.select("post_id", F.struct(*TRACKED).alias("_values"), F.explode("seen").alias("_at"))
    # Copies of an appearance are next to each other and are skipped.
    own = Window.partitionBy("post_id").orderBy("_at")
    before = F.lag("_values").over(own)
    each = each.withColumn("_new", F.lag("_at").over(own).isNull() | ~before.eqNullSafe(F.col("_values")))
    runs = each.withColumn("_run", F.count(F.when(F.col("_new"), 1)).over(own))
    return runs.groupBy("post_id", "_run").agg(
        F.first("_values").alias("_values"), F.array_sort(F.collect_set("_at")).alias("seen")).select(
        "post_id", *[F.col("_values")[c].alias(c) for c in TRACKED], "seen")


def load_post_versions(spark: SparkSession, root: str, captures: DataFrame) -> DataFrame:
    """Merge captures into the stored versions at ``root``; only buckets of the posts in them are rewritten."""
    return commits.upsert(spark, root, post_versions(captures), "post_id", joined_versions)


def dimension(versions: DataFrame) -> DataFrame:
    """The dimension table: numbered versions with the time in which each was valid."""
    own = Window.partitionBy("post_id").orderBy(F.col("seen")[0])
    numbered = versions.select(
        "post_id", F.row_number().over(own).alias("version"), *TRACKED, F.col("seen")[0]["at"].alias("valid_from"),
        F.lead(F.col("seen")[0]["at"]).over(own).alias("valid_to"),
        F.lead("post_id").over(own).isNull().alias("is_current"))
    return numbered


def post_history_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of every post's descriptive values.  Captured listings are
    loaded first; the posts of delivered pages, many of them older, are merged into the stored table."""
    root = f"{work_dir(spark, 'post_history_dimension')}/versions"
    load_post_versions(spark, root, tables.captures(spark, base_dir))
    return dimension(load_post_versions(spark, root, scan_pages(tables.responses(spark, base_dir))))


# -------------------------------------------------------------- erasure

def deleted_accounts(history: DataFrame) -> DataFrame:
    """Names of accounts that were deleted: a post of theirs lost its name
    and no post shows the name at that time or later.

    A column ``name``; all steps are aggregates that combine before the shuffle."""
    name = F.col("author.name")
    last = history.groupBy("post_id").agg(
        F.max_by(F.struct(name.alias("name")), C.appearance_order())["name"].alias("_last"), F.max("captured_at").alias("_gone"))
    named = history.where(name.isNotNull()).groupBy("post_id", name.alias("name")).agg(F.max("captured_at").alias("_seen"))
    both = named.join(last, "post_id")
    return both.groupBy("name").agg(
        F.max("_seen").alias("_seen"), F.max(F.when(F.col("_last").isNull(), F.col("_gone"))).alias("_gone")).where(
        "_gone > _seen").select("name")


def store_history(history: DataFrame, path: str) -> None:
    """Write the history as Parquet, a folder for each snapshot day."""
    history.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(path)


def erase_accounts(spark: SparkSession, path: str) -> None:
    """Take the names of deleted accounts out of the stored history at ``path``.

    The days that hold such a name are replaced whole, so that none of their
    old files remains; other days stay as they are.  The cleaned rows are saved
    in the work folder before any day is replaced, so they are still there
    if a run stops while it replaces days.

    The stored files hold one day each.  As long as the names fit into every task, rows
    stay with their day and the history is not shuffled again."""
    history = spark.read.schema(tables.TABLES["listing_captures"]).parquet(path)
    names = saved(deleted_accounts(history).withColumn("_hit", F.lit(True)), "deleted-accounts")
    few = names.count() <= FEW_NAMES
    erased = history.join(F.broadcast(names) if few else names, F.col("author.name") == F.col("name"), "left").drop("name")
    cleaned = saved(erased.withColumn("author", F.when(F.col("_hit").isNull(), F.col("author"))), "erased-history")
    days = F.broadcast(cleaned.where("_hit").select("snapshot_date").distinct())
    replaced = cleaned.join(days, "snapshot_date", "left_semi").drop("_hit")
    (replaced if few else replaced.hint("rebalance", "snapshot_date")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)


def erase_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history of all listings without the names of deleted accounts."""
    path = f"{work_dir(spark, 'erase_deleted_accounts')}/history"
    history = captured_history(spark, base_dir)
    store_history(history, path)
    erase_accounts(spark, path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


# ------------------------------------------------------------- subtotals

LEVELS = ["month", "community", "language", "total"]


def engagement_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, authors, score and comments by language, community and month,
    with a row for each community, each language and everything.

    ``level`` tells which, since a community without a language has null there too.
    Posts are added up by author and month first; only those sums are repeated for the four levels."""
    posts = tables.captures(spark, base_dir).groupBy("post_id").agg(
        F.max_by(F.struct("community", F.col("author.name").alias("author"), "score", "num_comments"),
                 C.appearance_order()).alias("_p"), F.min("snapshot_date").alias("_day"))
    sums = posts.groupBy(F.col("_p.community").alias("community"), month_start("_day").alias("month"),
                         F.col("_p.author").alias("author")).agg(
        F.count("*").alias("posts"), F.sum("_p.score").alias("score"), F.sum("_p.num_comments").alias("comments"))
    language = tables.watched(spark, base_dir).groupBy("community").agg(F.max("language").alias("language"))
    keys = ["language", "community", "month"]
    level: Column = F.element_at(F.array(*map(F.lit, LEVELS)), F.length(F.regexp_replace(
        F.bin(F.grouping_id(*keys)), "0", "")) + 1)
    return sums.join(language, "community", "left").groupingSets(
        [keys[:n] for n in (3, 2, 1, 0)], *keys).agg(
        level.alias("level"), F.sum("posts").alias("posts"), F.count_distinct("author").alias("authors"),
        F.sum("score").alias("total_score"), F.sum("comments").alias("total_comments")).select(
        "level", *keys, "posts", "authors", "total_score", "total_comments")


LISTING_SCAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_responses
           WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.children') = 'ARRAY' END
           QUALIFY received_at = max(received_at) OVER (PARTITION BY capture_id, page)),
c AS (SELECT capture_id, page, received_at, community, snapshot_date, unnest(CAST(body->'$.children' AS JSON[])) AS child,
             generate_subscripts(CAST(body->'$.children' AS JSON[]), 1) AS place FROM d)
SELECT child->>'$.data.id' AS post_id, capture_id, community, snapshot_date,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY page, place) AS INTEGER) AS listing_rank,
       child->>'$.data.title' AS title, CAST(child->>'$.data.score' AS BIGINT) AS score, child->>'$.data.url' AS url,
       CASE WHEN json_type(child, '$.data.author') = 'OBJECT' THEN {'name': child->>'$.data.author.name'} END AS author,
       CAST(child->>'$.data.num_comments' AS BIGINT) AS num_comments, CAST(child->>'$.data.created_utc' AS DOUBLE) AS created_utc,
       child->>'$.data.link_flair_text' AS link_flair_text, CAST(child->>'$.data.upvote_ratio' AS DOUBLE) AS upvote_ratio,
       CAST(child->>'$.data.is_self' AS BOOLEAN) AS is_self,
       CAST(child->>'$.data.total_awards_received' AS BIGINT) AS total_awards_received,
       CAST(child->>'$.data.over_18' AS BOOLEAN) AS over_18, child->>'$.data.distinguished' AS distinguished,
       CAST(child->>'$.data.subreddit_subscribers' AS BIGINT) AS subreddit_subscribers, received_at AS captured_at
FROM c WHERE child->>'$.kind' = 'post'
"""

CAPTURED_HISTORY_SQL = f"SELECT * FROM listing_captures UNION ALL BY NAME ({LISTING_SCAN_SQL})"

POST_HISTORY_DIMENSION_SQL = f"""
WITH a AS (SELECT DISTINCT post_id, captured_at, capture_id, listing_rank, community, title, url,
                  coalesce(author.name, 'Deleted') AS author, link_flair_text, over_18, distinguished
           FROM ({CAPTURED_HISTORY_SQL})),
b AS (SELECT *, row(community, title, url, author, link_flair_text, over_18, distinguished) AS v FROM a),
c AS (SELECT *, lag(v) OVER w AS p, row_number() OVER w AS n FROM b
      WINDOW w AS (PARTITION BY post_id ORDER BY captured_at, capture_id, listing_rank DESC))
SELECT post_id, CAST(row_number() OVER w AS INTEGER) AS version, community, title, url, author, link_flair_text, over_18,
       distinguished, captured_at AS valid_from, lead(captured_at) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM c WHERE n = 1 OR v IS DISTINCT FROM p WINDOW w AS (PARTITION BY post_id ORDER BY n)
"""

ERASE_DELETED_ACCOUNTS_SQL = f"""
WITH h AS ({CAPTURED_HISTORY_SQL}),
l AS (SELECT post_id, author.name AS name, captured_at AS t FROM h
      QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY captured_at DESC, capture_id DESC, listing_rank) = 1),
g AS (SELECT DISTINCT h.author.name AS name FROM h JOIN l USING (post_id)
      WHERE h.author.name IS NOT NULL AND l.name IS NULL
        AND l.t > (SELECT max(x.captured_at) FROM h x WHERE x.author.name = h.author.name))
SELECT h.* REPLACE (CASE WHEN author.name IS NULL OR author.name NOT IN (SELECT name FROM g) THEN author END AS author) FROM h
"""

ENGAGEMENT_SUBTOTALS_SQL = """
WITH l AS (SELECT post_id, community, author.name AS author, score, num_comments FROM listing_captures
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY captured_at DESC, capture_id DESC, listing_rank) = 1),
p AS (SELECT l.*, CAST(date_trunc('month', d) AS DATE) AS month, language FROM l
      JOIN (SELECT post_id, min(snapshot_date) AS d FROM listing_captures GROUP BY ALL) USING (post_id)
      LEFT JOIN watched_communities USING (community))
SELECT CASE grouping(language, community, month) WHEN 0 THEN 'month' WHEN 1 THEN 'community' WHEN 3 THEN 'language'
            ELSE 'total' END AS level, language, community, month, count(*) AS posts, count(DISTINCT author) AS authors,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(num_comments) AS BIGINT) AS total_comments
FROM p GROUP BY GROUPING SETS ((language, community, month), (language, community), (language), ())
"""
