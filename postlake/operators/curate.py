"""Curation operators for raw snapshots: completeness filter, lenient score
parsing, score bounds, min-max normalization and title lower-casing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake import functions as PF


def drop_incomplete(df: DataFrame, required: Sequence[str] = ("title", "url")) -> DataFrame:
    """Drop rows where any ``required`` column is null; keep everything else.

    Written as ``isNotNull`` predicates (not ``dropna``) so they are pushed
    into the scan."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def current_landing(df: DataFrame, keys: Sequence[str] = ("community", "snapshot_date")) -> DataFrame:
    """Rows of the newest landing (greatest landed_at) of each ``keys`` snapshot.

    The newest landing time per snapshot is a small partial/final aggregate;
    the rows are then kept by a semi join on (keys, landed_at).  Unlike a
    window, the join can be split by adaptive execution when one snapshot
    holds a large share of the rows, and it becomes a broadcast join when
    the list of snapshots is small."""
    newest = df.groupBy(*keys).agg(F.max("landed_at").alias("landed_at"))
    return df.join(newest, [*keys, "landed_at"], "left_semi")


def score_bounds(df: DataFrame, by: Sequence[str] = (), value: str = "score") -> DataFrame:
    """score_min, score_max and valid_scores of the leniently parsed score."""
    parsed = PF.lenient_int(value)
    return df.groupBy(*by).agg(
        F.min(parsed).alias("score_min"),
        F.max(parsed).alias("score_max"),
        F.count(parsed).alias("valid_scores"),
    )


def scaled(value, lo, hi):
    """(value - lo) / (hi - lo) on 64-bit integers; null when hi = lo."""
    v, lo, hi = (F.col(x) if isinstance(x, str) else x for x in (value, lo, hi))
    span = hi.cast("bigint") - lo.cast("bigint")
    return F.when(span != 0, (v.cast("bigint") - lo.cast("bigint")).cast("double") / span.cast("double"))


def normalize_with(df: DataFrame, lo: int, hi: int, value: str = "score",
                   output: str = "score_normalized") -> DataFrame:
    """Append the min-max scaled parsed ``value`` given the bounds."""
    return df.withColumn(output, scaled(PF.lenient_int(value), F.lit(lo), F.lit(hi)))


def group_bounds(df: DataFrame, by: Sequence[str], value: str = "score", parse: bool = True) -> DataFrame:
    """Per ``by`` group: _lo, _hi and _valid (count) of the (parsed) value."""
    v = PF.lenient_int(value) if parse else F.col(value)
    return df.groupBy(*by).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.count(v).alias("_valid"))


def normalize_within(df: DataFrame, by: Sequence[str], value: str = "score",
                     output: str = "score_normalized", parse: bool = True) -> DataFrame:
    """Min-max scale ``value`` within each ``by`` group.

    The bounds are a partial/final aggregate joined back on the group keys,
    so a group holding a large share of the rows is split across tasks by
    the join instead of landing in one window partition."""
    v = PF.lenient_int(value) if parse else F.col(value)
    bounds = group_bounds(df, by, value, parse)
    return df.join(bounds, list(by)).withColumn(output, scaled(v, F.col("_lo"), F.col("_hi"))) \
        .drop("_lo", "_hi", "_valid")


def lower_title(df: DataFrame, column: str = "title") -> DataFrame:
    """Lower-case the title in place (locale-free full case mapping)."""
    return df.withColumn(column, PF.lower_text(column))
