"""SQL text of the column functions, for reference queries in DuckDB.

These fragments state the same rules as the Spark column functions so that
the reference SQL of a job can be written over the raw tables.  ``{x}`` is
the argument.
"""

# Lenient integer text (see postlake.functions.lenient_int); 32-bit form.
LENIENT_INT32 = (
    r"TRY_CAST(NULLIF(regexp_extract({x}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\v\f\r]*$', 1), '') AS INTEGER)"
)
LENIENT_INT64 = LENIENT_INT32.replace("AS INTEGER", "AS BIGINT")
PLAIN_INT64 = r"TRY_CAST(NULLIF(regexp_extract({x}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1), '') AS BIGINT)"

# Locale-free full lower-casing: dotted capital I becomes 'i' + U+0307 and a
# capital sigma ending a word becomes the final form.
LOWER = (
    "lower(regexp_replace(replace({x}, chr(304), 'i' || chr(775)), "
    "'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
)

# Epoch seconds, fraction dropped, as UTC wall-clock time.
EPOCH_UTC = "make_timestamp(CAST(trunc({x}) AS BIGINT) * 1000000)"

AUTHOR = "coalesce({x}.name, 'Deleted')"


def sql(template: str, x: str) -> str:
    """Fill a fragment with its argument."""
    return template.replace("{x}", x)

# Unicode White_Space characters as a regular-expression class.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\v\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}]"
)
NORMALIZE_TITLE = LOWER.replace(
    "{x}",
    f"regexp_replace(regexp_replace({{x}}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'), "
    f"'{WHITE_SPACE_CLASS}+', ' ', 'g')",
)
TRIM_WHITE_SPACE = f"regexp_replace({{x}}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"

# Latest appearance of each post among captured rows.
LATEST_SQL = (
    "SELECT * FROM listing_captures QUALIFY row_number() OVER (PARTITION BY post_id "
    "ORDER BY captured_at DESC, capture_id DESC, listing_rank ASC) = 1"
)
# Ranks 1..50 of each community-day's authoritative capture, copies once.
DAILY_LISTING_SQL = """
SELECT * FROM listing_captures
WHERE listing_rank BETWEEN 1 AND 50 AND capture_id IN (
  SELECT capture_id FROM capture_runs WHERE status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY community, snapshot_date
                             ORDER BY started_at DESC, capture_id DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY capture_id, listing_rank ORDER BY post_id) = 1
"""
