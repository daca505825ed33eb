"""Column functions: each returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation and never leaves
the JVM.  Results do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# Lenient integer text: optional white space and sign, digits, an optional
# '.' with optional fraction digits (dropped), optional white space.
LENIENT_INT = rf"^{ASCII_WS}*([+-]?[0-9]+)(\.[0-9]*)?{ASCII_WS}*\z"
# Plain integer text: optional white space and sign, digits, optional white space.
PLAIN_INT = rf"^{ASCII_WS}*([+-]?[0-9]+){ASCII_WS}*\z"
# Decimal text without exponent, such as '0.82', '1', '.5' or '-3.'.
DECIMAL = rf"^{ASCII_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+){ASCII_WS}*\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c, bits: int = 32) -> Column:
    """Integer part of lenient numeric text; null when it does not parse or
    does not fit ``bits`` (32 or 64) bits.  ``' 12 '`` → 12, ``'-3.7'`` → -3,
    ``'7.'`` → 7; ``'abc'``, ``'1e3'``, ``'.5'`` and ``'0x10'`` → null."""
    digits = F.regexp_extract(_col(c), LENIENT_INT, 1)
    return F.when(digits != "", digits.try_cast("int" if bits == 32 else "bigint"))


def plain_int(c, bits: int = 64) -> Column:
    """Integer text without fraction; null otherwise."""
    digits = F.regexp_extract(_col(c), PLAIN_INT, 1)
    return F.when(digits != "", digits.try_cast("int" if bits == 32 else "bigint"))


def is_lenient_int(c, bits: int = 32) -> Column:
    """True when ``lenient_int`` gives a value."""
    return lenient_int(c, bits).isNotNull()


def decimal_double(c) -> Column:
    """Finite decimal text to double; null otherwise."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL), F.trim(text).try_cast("double"))


def text_bool(c) -> Column:
    """'true' / 'false' in any case, after trimming ASCII white space; else null."""
    t = F.lower(F.regexp_replace(_col(c), rf"^{ASCII_WS}+|{ASCII_WS}+\z", ""))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def text_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a zone-less timestamp; null when invalid."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def text_date(c) -> Column:
    """'yyyy-MM-dd' to a date; null when invalid."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def author_name(author) -> Column:
    """The author's name, or 'Deleted' when the account struct or name is null."""
    return F.coalesce(_col(author).getField("name"), F.lit("Deleted"))


def epoch_to_timestamp(seconds, tz: str | Column = "UTC") -> Column:
    """Epoch seconds (fraction dropped) as wall-clock time in zone ``tz``.

    The arithmetic is on zone-less timestamps, so the result does not depend
    on the session time zone."""
    whole = _col(seconds).try_cast("bigint")
    utc = F.timestamp_add("SECOND", whole, F.expr(EPOCH))
    if isinstance(tz, str) and tz.upper() == "UTC":
        return utc
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz_col, utc)


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (zone-less timestamps) as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` (zone-less timestamps) as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 3.6e9


def ntz_to_instant(c) -> Column:
    """A zone-less UTC wall-clock timestamp as an instant (TIMESTAMP), for
    event-time watermarks and windows; independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(c)))


def instant_to_ntz(c) -> Column:
    """An instant back to zone-less UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(EPOCH))


def title_length(title) -> Column:
    """Unicode code points of the title as given (untrimmed); null for null."""
    return F.length(_col(title))


def lower_text(c) -> Column:
    """Locale-free full Unicode lower-casing ('İ' → 'i' + U+0307, final 'Σ' → 'ς')."""
    return F.lower(_col(c))


def trim_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def normalize_title(c) -> Column:
    """Trim Unicode white space, collapse inner runs of it to one space, lower-case."""
    return F.lower(F.regexp_replace(trim_white_space(c), r"\p{IsWhite_Space}+", " "))


def word_tokens(c) -> Column:
    """Maximal runs of Unicode letters and decimal digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def term_tokens(c) -> Column:
    """Maximal runs of Unicode letters, marks and decimal digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def bool_text(c) -> Column:
    """Boolean as 'True' / 'False' text, as the raw zone stores it."""
    b = _col(c)
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
