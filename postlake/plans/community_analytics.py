"""Author, community and title analytics over distinct posts.

Most jobs first reduce the capture log to one row per post
(``post_attributes``) with the columns they need, an aggregate that combines
partially before the shuffle, then group by the report's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import functions as PF
from postlake.functions import sql_text as Q
from postlake.operators import captures as C
from postlake.plans.post_analytics import post_attributes
from postlake.sources import tables

LATEST = Q.LATEST_SQL


def _epoch(x: str) -> str:
    return Q.sql(Q.EPOCH_UTC, x)


def _posts(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return post_attributes(tables.captures(spark, base_dir), *columns)


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: posts, communities reached, total latest score and comments."""
    cap = tables.captures(spark, base_dir)
    latest = C.latest_appearance(cap, ["author", "community", "score", "num_comments", "created_utc"])
    return latest.groupBy(PF.author_name("author").alias("author")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("community").alias("communities"),
        F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"),
        PF.epoch_to_timestamp(F.min("created_utc")).alias("first_post_at"))


AUTHOR_ACTIVITY_SQL = f"""
WITH l AS ({LATEST})
SELECT {Q.sql(Q.AUTHOR, 'author')} AS author, count(*) AS posts, count(DISTINCT community) AS communities,
       sum(score) AS total_score, sum(num_comments) AS total_comments,
       {_epoch('min(created_utc)')} AS first_post_at
FROM l GROUP BY 1
"""


def top_authors_per_community(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k authors with most distinct listed posts in each community."""
    cap = tables.captures(spark, base_dir).where(F.col("author.name").isNotNull())
    pairs = cap.select("community", F.col("author.name").alias("author"), "post_id").distinct()
    counts = pairs.groupBy("community", "author").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("community").orderBy(F.col("posts").desc(), F.col("author").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "community", F.col("rank").cast("int").alias("rank"), "author", "posts")


TOP_AUTHORS_PER_COMMUNITY_SQL = """
WITH c AS (SELECT community, author.name AS author, count(DISTINCT post_id) AS posts
           FROM listing_captures WHERE author.name IS NOT NULL GROUP BY ALL)
SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY posts DESC, author) AS INTEGER) AS rank,
       author, posts FROM c QUALIFY rank <= 10
"""


def duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized titles posted under two or more different URLs."""
    p = _posts(spark, base_dir, "community", "title", "url", "author").withColumn(
        "norm_title", PF.normalize_title("title"))
    p = p.where(F.col("norm_title").isNotNull() & (F.col("norm_title") != ""))
    g = p.groupBy("community", "norm_title").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.col("author.name")).alias("authors"))
    return g.where(F.col("urls") >= 2)


DUPLICATE_TITLES_SQL = f"""
WITH l AS ({LATEST}),
n AS (SELECT *, {Q.sql(Q.NORMALIZE_TITLE, 'title')} AS norm_title FROM l)
SELECT community, norm_title, count(*) AS posts, count(DISTINCT url) AS urls,
       count(DISTINCT author.name) AS authors
FROM n WHERE norm_title IS NOT NULL AND norm_title <> '' GROUP BY ALL HAVING count(DISTINCT url) >= 2
"""


def crosspost_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link URLs posted in more than one community."""
    p = _posts(spark, base_dir, "community", "url", "created_utc", "is_self").where(
        (~F.col("is_self")) & F.col("url").isNotNull())
    g = p.groupBy("url").agg(
        F.count_distinct("community").alias("communities"),
        F.count(F.lit(1)).alias("posts"),
        PF.epoch_to_timestamp(F.min("created_utc")).alias("first_created"))
    return g.where(F.col("communities") >= 2)


CROSSPOST_URLS_SQL = f"""
WITH l AS ({LATEST})
SELECT url, count(DISTINCT community) AS communities, count(*) AS posts,
       {_epoch('min(created_utc)')} AS first_created
FROM l WHERE NOT is_self AND url IS NOT NULL GROUP BY url HAVING count(DISTINCT community) >= 2
"""


def author_posting_sessions(spark: SparkSession, base_dir: str, gap_hours: int = 6) -> DataFrame:
    """Each author's posts grouped into sessions split by quiet gaps.

    Two passes keep a prolific author from landing in one task: sessions
    are first cut within (author, hour), then the partial sessions (at most
    one or two per author-hour) are merged across hour boundaries."""
    p = _posts(spark, base_dir, "community", "author", "created_utc").where(F.col("author.name").isNotNull()).select(
        F.col("author.name").alias("author"), "community",
        PF.epoch_to_timestamp("created_utc").alias("t"))
    gap = gap_hours * 3600
    p = p.withColumn("_s", F.timestamp_diff("SECOND", F.expr(PF.EPOCH), F.col("t")))
    p = p.withColumn("_bucket", F.floor(F.col("_s") / 3600))
    w1 = Window.partitionBy("author", "_bucket").orderBy("_s")
    cut = p.withColumn("_new", F.coalesce((F.col("_s") - F.lag("_s").over(w1) > gap).cast("int"), F.lit(1)))
    cut = cut.withColumn("_seg", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    parts = cut.groupBy("author", "_bucket", "_seg").agg(
        F.min("_s").alias("_a"), F.max("_s").alias("_b"), F.count(F.lit(1)).alias("_n"),
        F.collect_set("community").alias("_c"))
    w2 = Window.partitionBy("author").orderBy("_a")
    merged = parts.withColumn(
        "_new", F.coalesce((F.col("_a") - F.lag("_b").over(w2) > gap).cast("int"), F.lit(1)))
    merged = merged.withColumn("_sess", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = merged.groupBy("author", "_sess").agg(
        F.min("_a").alias("_a"), F.max("_b").alias("_b"), F.sum("_n").alias("posts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_c")))).cast("bigint").alias("communities"))
    epoch = F.expr(PF.EPOCH)
    return out.select(
        "author", F.timestamp_add("SECOND", F.col("_a"), epoch).alias("session_start"),
        F.timestamp_add("SECOND", F.col("_b"), epoch).alias("session_end"), "posts", "communities")


AUTHOR_POSTING_SESSIONS_SQL = f"""
WITH l AS ({LATEST}),
p AS (SELECT author.name AS author, community, {_epoch('created_utc')} AS t FROM l WHERE author.name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS nw
      FROM p WINDOW w AS (PARTITION BY author ORDER BY t)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY author ORDER BY t ROWS UNBOUNDED PRECEDING) AS sess FROM g)
SELECT author, min(t) AS session_start, max(t) AS session_end, count(*) AS posts,
       count(DISTINCT community) AS communities
FROM s GROUP BY author, sess
"""


def approx_distinct_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per community and month (HyperLogLog++)."""
    cap = tables.captures(spark, base_dir)
    return cap.groupBy("community", PF.month_start("snapshot_date").alias("month")).agg(
        F.approx_count_distinct(F.col("author.name"), rsd).alias("authors_est"),
        F.count(F.lit(1)).alias("rows"))


def _peak_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    cap = tables.captures(spark, base_dir)
    return cap.groupBy("post_id").agg(F.max("community").alias("community"), F.max("score").alias("score"))


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of peak post scores."""
    g = _peak_scores(spark, base_dir).groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("community", "posts", *[F.col("_q")[i].cast("bigint").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def exact_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile of peak post scores.

    ``percentile_disc`` keeps a value → count map per group, which is
    combined partially on the map side, so its size follows the number of
    distinct scores rather than the number of posts."""
    q = {n: F.expr(f"percentile_disc({v}) WITHIN GROUP (ORDER BY score)").cast("bigint").alias(n)
         for n, v in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]}
    return _peak_scores(spark, base_dir).groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"), q["p50"], q["p90"], q["p99"])


EXACT_SCORE_QUANTILES_SQL = """
WITH p AS (SELECT post_id, max(community) AS community, max(score) AS score FROM listing_captures GROUP BY ALL)
SELECT community, count(*) AS posts,
       list_sort(list(score))[CAST(greatest(ceil(0.5 * count(*)), 1) AS INTEGER)] AS p50,
       list_sort(list(score))[CAST(greatest(ceil(0.9 * count(*)), 1) AS INTEGER)] AS p90,
       list_sort(list(score))[CAST(greatest(ceil(0.99 * count(*)), 1) AS INTEGER)] AS p99
FROM p GROUP BY community
"""


def stratified_post_sample(spark: SparkSession, base_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of up to k distinct posts per community.

    Each post gets a pseudo-random key from a seeded hash of its id; the k
    smallest keys per community form a uniform sample without replacement.
    The ``row_number`` filter becomes a group limit before the shuffle."""
    cap = tables.captures(spark, base_dir)
    latest = C.latest_appearance(cap, ["community", "title", "score"])
    return stratified_sample(latest, k, seed).select("community", "post_id", "title", "score")


def stratified_sample(posts: DataFrame, k: int, seed: int, by: str = "community",
                      key: str = "post_id") -> DataFrame:
    """Up to k rows per ``by`` group, uniformly without replacement: the k
    smallest seeded hashes of ``key`` (ties broken by the key itself)."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    w = Window.partitionBy(by).orderBy(h, F.col(key))
    return posts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def author_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly author cohorts by first post month and their later activity."""
    p = _posts(spark, base_dir, "author").where(F.col("author.name").isNotNull()).select(
        F.col("author.name").alias("author"), PF.month_start("first_day").alias("month"))
    # Distinct (author, month) rows, each tagged with the author's first month
    # by a window over the author's months (at most one row per month).
    active = p.distinct().withColumn("cohort", F.min("month").over(Window.partitionBy("author")))
    counts = active.groupBy("cohort", F.col("month").alias("active_month")).agg(
        F.count(F.lit(1)).alias("authors"))
    # Every author is active in the cohort month itself, so that count is the cohort size.
    size = F.max(F.when(F.col("active_month") == F.col("cohort"), F.col("authors"))).over(
        Window.partitionBy("cohort"))
    return counts.select(
        "cohort", "active_month",
        F.months_between("active_month", "cohort").cast("int").alias("months_since"),
        "authors", size.alias("cohort_size"))


AUTHOR_COHORTS_SQL = """
WITH pm AS (SELECT post_id, arg_max_null(author.name, (captured_at, capture_id, -listing_rank)) AS author,
                   date_trunc('month', min(snapshot_date)) AS month
            FROM listing_captures GROUP BY post_id),
a AS (SELECT DISTINCT author, CAST(month AS DATE) AS month FROM pm WHERE author IS NOT NULL),
c AS (SELECT author, min(month) AS cohort FROM a GROUP BY ALL),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort, a.month AS active_month, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS authors, any_value(z.cohort_size) AS cohort_size
FROM a JOIN c USING (author) JOIN z USING (cohort) GROUP BY c.cohort, a.month
"""


def posting_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts by ISO weekday and UTC hour of creation, per community."""
    p = _posts(spark, base_dir, "community", "created_utc").withColumn("_t", PF.epoch_to_timestamp("created_utc"))
    return p.groupBy("community", (F.weekday("_t") + 1).cast("int").alias("weekday"),
                     F.hour("_t").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("peak_score").alias("avg_peak_score"))


POSTING_HOUR_PROFILE_SQL = f"""
WITH l AS ({LATEST}),
m AS (SELECT post_id, max(score) AS peak FROM listing_captures GROUP BY ALL),
p AS (SELECT l.community, {_epoch('l.created_utc')} AS t, m.peak FROM l JOIN m USING (post_id))
SELECT community, CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS posts, avg(peak) AS avg_peak_score
FROM p GROUP BY ALL
"""


def community_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily subscriber count and change since the previous observed day."""
    cap = tables.captures(spark, base_dir).where(F.col("subreddit_subscribers").isNotNull())
    d = cap.groupBy("community", "snapshot_date").agg(F.max("subreddit_subscribers").alias("subscribers"))
    w = Window.partitionBy("community").orderBy("snapshot_date")
    d = d.withColumn("prev_date", F.lag("snapshot_date").over(w)).withColumn("_p", F.lag("subscribers").over(w))
    return d.select(
        "community", "snapshot_date", "subscribers", "prev_date",
        (F.col("subscribers") - F.col("_p")).alias("change"),
        F.when(F.col("_p") != 0, (F.col("subscribers") - F.col("_p")) / F.col("_p")).alias("pct_change"))


COMMUNITY_GROWTH_SQL = """
WITH d AS (SELECT community, snapshot_date, max(subreddit_subscribers) AS subscribers FROM listing_captures
           WHERE subreddit_subscribers IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(subscribers) OVER w AS ps
      FROM d WINDOW w AS (PARTITION BY community ORDER BY snapshot_date))
SELECT community, snapshot_date, subscribers, prev_date, subscribers - ps AS change,
       CASE WHEN ps <> 0 THEN CAST(subscribers - ps AS DOUBLE) / ps END AS pct_change FROM p
"""


def new_posts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts entering a community's listings for the first time, and their age."""
    p = _posts(spark, base_dir, "community", "created_utc")
    age = PF.hours_between(PF.epoch_to_timestamp("created_utc"), F.col("first_seen"))
    return p.groupBy("community", F.col("first_day")).agg(
        F.count(F.lit(1)).alias("new_posts"), F.avg(age).alias("avg_age_hours"),
        F.max(age).alias("oldest_age_hours"))


NEW_POSTS_PER_DAY_SQL = f"""
WITH l AS ({LATEST}),
f AS (SELECT post_id, min(snapshot_date) AS first_day, min(captured_at) AS first_seen FROM listing_captures GROUP BY ALL),
p AS (SELECT l.community, f.first_day,
             (epoch_us(f.first_seen) - epoch_us({_epoch('l.created_utc')})) / 3.6e9 AS age
      FROM l JOIN f USING (post_id))
SELECT community, first_day, count(*) AS new_posts, avg(age) AS avg_age_hours, max(age) AS oldest_age_hours
FROM p GROUP BY ALL
"""


def engagement_top_k(spark: SparkSession, base_dir: str, k: int = 20, min_score: int = 10) -> DataFrame:
    """Posts with the most comments per point of score in each community."""
    cap = tables.captures(spark, base_dir)
    latest = C.latest_appearance(cap, ["community", "score", "num_comments"])
    q = latest.where(F.col("score") >= min_score).withColumn(
        "ratio", F.col("num_comments").cast("double") / F.col("score"))
    w = Window.partitionBy("community").orderBy(F.col("ratio").desc(), F.col("num_comments").desc(),
                                                F.col("post_id").asc())
    return q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "community", F.col("rank").cast("int").alias("rank"), "post_id", "score", "num_comments", "ratio")


ENGAGEMENT_TOP_K_SQL = f"""
WITH l AS ({LATEST})
SELECT community,
       CAST(row_number() OVER (PARTITION BY community ORDER BY CAST(num_comments AS DOUBLE) / score DESC,
                               num_comments DESC, post_id) AS INTEGER) AS rank,
       post_id, score, num_comments, CAST(num_comments AS DOUBLE) / score AS ratio
FROM l WHERE score >= 10 QUALIFY rank <= 20
"""


def url_domain(url) -> "F.Column":
    """Host of an http(s) URL, lower-cased, without one leading 'www.'."""
    host = F.lower(F.regexp_extract(url, r"^(?i)https?://([^/?#:]*)", 1))
    return F.regexp_replace(host, r"^www\.", "")


def url_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, total peak score and authors per community and linked domain."""
    p = _posts(spark, base_dir, "community", "url", "is_self", "author").where(
        (~F.col("is_self")) & F.lower("url").rlike("^https?://"))
    return p.groupBy("community", url_domain(F.col("url")).alias("domain")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("peak_score").alias("total_score"),
        F.count_distinct(F.col("author.name")).alias("authors"))


URL_DOMAIN_COUNTS_SQL = f"""
WITH l AS ({LATEST}),
m AS (SELECT post_id, max(score) AS peak FROM listing_captures GROUP BY ALL)
SELECT community,
       regexp_replace(lower(regexp_extract(url, '^(?i)https?://([^/?#:]*)', 1)), '^www\\.', '') AS domain,
       count(*) AS posts, sum(peak) AS total_score, count(DISTINCT author.name) AS authors
FROM l JOIN m USING (post_id)
WHERE NOT is_self AND regexp_matches(lower(url), '^https?://') GROUP BY ALL
"""


def title_term_frequency(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The k most frequent title terms per community and month."""
    p = _posts(spark, base_dir, "community", "title").where(F.col("title").isNotNull())
    terms = F.array_distinct(F.filter(PF.term_tokens("title"), lambda t: F.length(t) >= 2))
    ex = p.select("community", PF.month_start("first_day").alias("month"), F.explode(terms).alias("term"))
    g = ex.groupBy("community", "month", "term").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("community", "month").orderBy(F.col("posts").desc(), F.col("term").asc())
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "community", "month", F.col("rank").cast("int").alias("rank"), "term", "posts")


TITLE_TERM_FREQUENCY_SQL = f"""
WITH l AS ({LATEST}),
f AS (SELECT post_id, CAST(date_trunc('month', min(snapshot_date)) AS DATE) AS month FROM listing_captures GROUP BY ALL),
t AS (SELECT DISTINCT l.post_id, l.community, f.month,
             unnest(regexp_extract_all({Q.sql(Q.LOWER, 'l.title')}, '[\\pL\\pM\\p{{Nd}}]+')) AS term
      FROM l JOIN f USING (post_id) WHERE l.title IS NOT NULL),
g AS (SELECT community, month, term, count(*) AS posts FROM t WHERE length(term) >= 2 GROUP BY ALL)
SELECT community, month,
       CAST(row_number() OVER (PARTITION BY community, month ORDER BY posts DESC, term) AS INTEGER) AS rank,
       term, posts FROM g QUALIFY rank <= 25
"""


def title_keyword_search(spark: SparkSession, base_dir: str, keyword: str = "thread") -> DataFrame:
    """Posts whose title contains a keyword, ignoring case, with their best showing."""
    cap = tables.captures(spark, base_dir)
    hit = cap.where(F.contains(PF.lower_text("title"), PF.lower_text(F.lit(keyword))))
    return hit.groupBy("post_id").agg(
        F.max_by(F.struct("community", "title"), C.appearance_order()).alias("_a"),
        F.min("listing_rank").alias("best_rank"), F.max("score").alias("max_score"),
        F.count_distinct("snapshot_date").alias("snapshots"),
    ).select("post_id", "_a.community", "_a.title", "best_rank", "max_score", "snapshots")


TITLE_KEYWORD_SEARCH_SQL = f"""
WITH h AS (SELECT * FROM listing_captures WHERE contains({Q.sql(Q.LOWER, 'title')}, 'thread'))
SELECT post_id, arg_max(community, (captured_at, capture_id, -listing_rank)) AS community,
       arg_max(title, (captured_at, capture_id, -listing_rank)) AS title,
       min(listing_rank) AS best_rank, max(score) AS max_score, count(DISTINCT snapshot_date) AS snapshots
FROM h GROUP BY post_id
"""


def moderator_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderator and admin posts per community and month, with their best ranks."""
    p = _posts(spark, base_dir, "community", "distinguished").where(F.col("distinguished").isNotNull())
    return p.groupBy("community", PF.month_start("first_day").alias("month"), "distinguished").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("best_rank").alias("avg_best_rank"))


MODERATOR_ACTIVITY_SQL = f"""
WITH l AS ({LATEST}),
f AS (SELECT post_id, CAST(date_trunc('month', min(snapshot_date)) AS DATE) AS month,
             min(listing_rank) AS best FROM listing_captures GROUP BY ALL)
SELECT community, month, distinguished, count(*) AS posts, avg(best) AS avg_best_rank
FROM l JOIN f USING (post_id) WHERE distinguished IS NOT NULL GROUP BY ALL
"""


def flair_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flair labels that differ only in case or surrounding white space."""
    p = _posts(spark, base_dir, "community", "link_flair_text").where(F.col("link_flair_text").isNotNull()).select(
        "community", "post_id", F.col("link_flair_text").alias("raw"),
        PF.lower_text(PF.trim_white_space("link_flair_text")).alias("canonical"))
    per_raw = p.groupBy("community", "canonical", "raw").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("community", "canonical").orderBy(F.col("_n").desc(), F.col("raw").asc())
    top = per_raw.withColumn("_r", F.row_number().over(w))
    return top.groupBy("community", "canonical").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("posts"),
        F.max(F.when(F.col("_r") == 1, F.col("raw"))).alias("most_used"),
    ).where(F.col("variants") >= 2)


FLAIR_VARIANTS_SQL = f"""
WITH l AS ({LATEST}),
p AS (SELECT community, link_flair_text AS raw, {Q.sql(Q.LOWER, Q.sql(Q.TRIM_WHITE_SPACE, 'link_flair_text'))} AS canonical
      FROM l WHERE link_flair_text IS NOT NULL),
r AS (SELECT community, canonical, raw, count(*) AS n FROM p GROUP BY ALL)
SELECT community, canonical, count(*) AS variants, sum(n) AS posts,
       min(raw) FILTER (WHERE n = mx) AS most_used
FROM (SELECT *, max(n) OVER (PARTITION BY community, canonical) AS mx FROM r)
GROUP BY ALL HAVING count(*) >= 2
"""
