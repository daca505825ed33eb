"""Forecasts of post scores from how scores grew before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators import captures as C
from postlake.session import saved
from postlake.sources import tables

# Posts that grow alike: listed for as many days, with a score of the same sign and number of binary digits.
KIND = ["days", "sign", "digits"]
# So many growths of all posts count beside those of a post's own kind.
PRIOR = 10


def growth_by_day(days: DataFrame) -> DataFrame:
    """Mean logarithmic growth of each kind of post, as known at the end of each day.

    A growth is known on its second day.  Sums by kind and day are small, so
    running totals over them replace any look back over the posts."""
    known = days.where("next_score * sign > 0").groupBy(*KIND, F.date_add("snapshot_date", 1).alias("snapshot_date")).agg(
        F.sum(F.log(F.col("next_score") / F.col("score"))).alias("sum"), F.count("*").alias("n"))
    # Days on which a kind is to be forecast need a total even if nothing new was learned on them.
    asked = days.select(*KIND, "snapshot_date").distinct().withColumns({"sum": F.lit(0.0), "n": F.lit(0).cast("bigint")})
    sums = known.unionByName(asked).groupBy(*KIND, "snapshot_date").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    every = Window.partitionBy(F.lit(0)).orderBy("snapshot_date")  # one row for each day
    overall = sums.groupBy("snapshot_date").agg(F.sum("sum").alias("_s"), F.sum("n").alias("_n")).select(
        "snapshot_date", F.coalesce(F.try_divide(F.sum("_s").over(every), F.sum("_n").over(every)), F.lit(0.0)).alias("_mean"))
    own = Window.partitionBy(*KIND).orderBy("snapshot_date")
    return sums.withColumns({"sum": F.sum("sum").over(own), "n": F.sum("n").over(own)}).join(overall, "snapshot_date").select(
        *KIND, "snapshot_date", ((F.col("sum") + PRIOR * F.col("_mean")) / (F.col("n") + PRIOR)).alias("growth"))


def forecast_scores(captures: DataFrame) -> DataFrame:
    """Each listed post's score at the end of a day and the one expected a day later.

    The forecast is the score times the growth that posts of its kind had so
    far; rows of later days never matter.  A score of 0 is expected to stay, and
    so is every score before any growth is known."""
    last = captures.groupBy("post_id", "snapshot_date").agg(
        F.max_by(F.struct("community", "score"), C.appearance_order()).alias("_l"))
    own = Window.partitionBy("post_id").orderBy("snapshot_date")
    score = F.col("_l.score")
    days = saved(last.select(
        "post_id", "snapshot_date", "_l.community", "_l.score", F.row_number().over(own).alias("days"),
        F.signum(score).cast("int").alias("sign"), F.when(score == 0, 0).otherwise(F.length(F.bin(F.abs(score)))).alias("digits"),
        F.when(F.lead("snapshot_date").over(own) == F.date_add("snapshot_date", 1), F.lead(score).over(own)).alias("next_score")),
        "post-days")
    return days.join(growth_by_day(days), [*KIND, "snapshot_date"]).select(
        "post_id", "snapshot_date", "community", "score", (F.col("score") * F.exp("growth")).alias("predicted_score"))


def score_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of every listed post's score for the next day, to see early which posts will rise."""
    return forecast_scores(tables.captures(spark, base_dir))
