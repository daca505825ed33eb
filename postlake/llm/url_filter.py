"""Filtering pages by url: explicit rules first, then path templates.

The templates of a host form a tree.  Segments that few pages of their branch
share become wildcards.  Sibling branches that differ in one segment and whose labelled
pages were judged alike are merged.  A template is rejected if nearly all of its
labelled pages are bad, smoothed so that a few pages do not suffice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import read_parquet
from postlake.session import saved

# Host (with its subdomains) and beginning of the path, and what happens to such pages.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# A segment stays literal if this many pages of its branch have it there.
LEAST_PAGES = 5
# Smoothed share of bad pages from which a template is rejected.
REJECT = 0.9


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_literals(paths: DataFrame, depth: str) -> DataFrame:
    """One row for each segment of ``paths``, with ``literal`` if enough pages
    share it below the first ``depth`` segments of their path."""
    segments = paths.select("*", F.posexplode(F.split(F.expr("substring(path, 2)"), "/")).alias("at", "segment")).withColumn(
        "branch", F.xxhash64(F.expr(f"substring_index(path, '/', {depth} + 1)")))
    keys = ["host", "branch", "at", "segment"]
    common = segments.groupBy(*keys).agg(F.sum("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES).select(
        *keys, F.col("segment").alias("literal"))
    return segments.join(common, keys, "left")


def path_templates(paths: DataFrame) -> DataFrame:
    """``template`` (segments, null for a wildcard) of each (host, path) of ``paths`` (host, path, n).

    Segments are counted below their own parent as far as enough pages share
    the way there.  Below that, the small branches of one parent are counted together."""
    shared = _with_literals(paths, "at").groupBy("host", "path").agg(
        F.first("n").alias("n"), F.count("literal").cast("int").alias("depth"))
    literal = F.when(F.col("at") < F.col("depth"), F.col("segment")).otherwise(F.col("literal"))
    return _with_literals(shared, "depth").groupBy("host", "path").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("at", F.when(F.col("at") != F.col("depth"), literal).alias("literal")))),
        lambda x: x["literal"]).alias("template"))


def template_verdicts(templates: DataFrame) -> DataFrame:
    """``rejected`` and ``bad_share`` of templates (host, template, labelled, bad)."""
    last = F.array_max(F.transform("template", lambda x, i: F.when(x.isNotNull(), i).otherwise(-1)))
    parent = F.transform("template", lambda x, i: F.when(i != F.col("_last"), x))
    branches = templates.withColumn("_last", last).withColumn("parent", parent).drop("_last")
    pooled = branches.groupBy("host", "parent").agg(F.sum("labelled").alias("_l"), F.sum("bad").alias("_b"))
    share = F.col("_b") / F.greatest("_l", F.lit(1))
    spread = F.sqrt((share * (1 - share) + 0.01) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) <= 2 * spread)
    bad, labelled = F.when(alike, F.col("_b")).otherwise(F.col("bad")), F.when(alike, F.col("_l")).otherwise(F.col("labelled"))
    return branches.join(pooled, ["host", "parent"]).select(
        "host", "template", ((bad + 1) / (labelled + 2)).alias("bad_share")).withColumn(
        "rejected", F.col("bad_share") >= REJECT)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES,
               bad_col: str | None = None) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``,
    ``template``, ``bad_share`` and ``verdict`` (allow or block).

    Pages that a rule decides are the labelled ones; ``bad_col`` may label more (true
    for a bad page, null for unknown).  A branch without labelled pages is
    never merged into another, so it stays allowed.  Urls that are null or lack
    ``://`` share the empty host and path."""
    host, path = url_parts(F.col(url_col))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         (F.col(bad_col) if bad_col else F.lit(None)).cast("boolean").alias("given"))
    action = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    ruled = saved(ruled.withColumn("rule", rule).withColumn("action", action).withColumn(
        "bad", F.coalesce("given", F.col("action") == "block")), "ruled-urls")
    paths = ruled.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("labelled"),
                                              F.count_if("bad").alias("bad"))
    shaped = saved(paths.join(path_templates(paths), ["host", "path"]), "url-templates")
    judged = template_verdicts(shaped.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))
    name = F.concat(F.lit("/"), F.array_join("template", "/", "*")).alias("template")
    by_path = shaped.select("host", "path", "template").join(judged, ["host", "template"]).select(
        "host", "path", name, "bad_share", "rejected")
    return ruled.join(by_path, ["host", "path"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
            "action", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template", "bad_share")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by their urls."""
    return judge_urls(read_parquet(spark, folder, "pages"))
