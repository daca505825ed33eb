"""Explicit schemas of every table the jobs read; nothing is inferred."""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
B, DT, TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUTHOR = _struct(("name", S))

# One row per post seen in one capture of a community's listing.
LISTING_CAPTURES = _struct(
    ("post_id", S), ("capture_id", L), ("community", S), ("snapshot_date", DT),
    ("listing_rank", I), ("title", S), ("score", L), ("url", S), ("author", AUTHOR),
    ("num_comments", L), ("created_utc", D), ("link_flair_text", S), ("upvote_ratio", D),
    ("is_self", B), ("total_awards_received", L), ("over_18", B), ("distinguished", S),
    ("subreddit_subscribers", L), ("captured_at", TS),
)

# One row per delivery of one page of a listing, as the forum's API sent it.
LISTING_RESPONSES = _struct(
    ("capture_id", L), ("page", I), ("received_at", TS), ("community", S), ("snapshot_date", DT), ("body", S),
)

# One row per attempt of the extraction job for one community and day.
CAPTURE_RUNS = _struct(
    ("capture_id", L), ("community", S), ("snapshot_date", DT), ("attempt", I),
    ("listing_kind", S), ("requested_limit", I), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("reported_count", I), ("error_message", S), ("host_tz", S),
)

# The 14 post columns of the wide CSV layout, in file order.
WIDE_COLUMNS = [
    "title", "score", "url", "author", "num_comments", "created_utc", "link_flair_text",
    "upvote_ratio", "title_length", "is_self", "total_awards_received", "over_18",
    "distinguised", "subreddit_subscribers",
]
# The five columns of the narrow CSV layout, in file order.
NARROW_COLUMNS = ["title", "score", "url", "num_comments", "created"]

WIDE_TEXT = _struct(*[(c, S) for c in WIDE_COLUMNS])
NARROW_TEXT = _struct(*[(c, S) for c in NARROW_COLUMNS])

# Landed raw records as a table: file, landing time and partition, then text.
_LANDING = [("source_file", S), ("landed_at", TS), ("community", S), ("snapshot_date", S)]
RAW_WIDE_ROWS = _struct(*_LANDING, *[(c, S) for c in WIDE_COLUMNS])
RAW_NARROW_ROWS = _struct(*_LANDING, *[(c, S) for c in NARROW_COLUMNS])

WATCHED_COMMUNITIES = _struct(
    ("community", S), ("display_name", S), ("language", S), ("listing_kind", S),
    ("post_limit", I), ("enabled", B), ("host_tz", S), ("added_at", TS), ("description", S),
)

# Typed form of the 14 post columns, as extracted from a listing.
POST_TYPED = _struct(
    ("title", S), ("score", L), ("url", S), ("author", S), ("num_comments", L),
    ("created_utc", TS), ("link_flair_text", S), ("upvote_ratio", D), ("title_length", I),
    ("is_self", B), ("total_awards_received", L), ("over_18", B), ("distinguised", S),
    ("subreddit_subscribers", L),
)

TABLES = {
    "listing_captures": LISTING_CAPTURES,
    "listing_responses": LISTING_RESPONSES,
    "capture_runs": CAPTURE_RUNS,
    "raw_wide_rows": RAW_WIDE_ROWS,
    "raw_narrow_rows": RAW_NARROW_ROWS,
    "watched_communities": WATCHED_COMMUNITIES,
}
