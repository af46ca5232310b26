"""Column expressions for review text: UTF-8 checks, decoding and the two tokenisers.

Everything here is a built-in Spark expression, so it runs inside the JVM
and, where Spark supports it, inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sequence encoder's filter characters: every ASCII punctuation character
# except the apostrophe, plus tab and newline.  Each becomes a space.
SEQUENCE_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'

# The ASCII punctuation characters the sentiment tokeniser strips from token edges.
EDGE_PUNCTUATION = string.punctuation

# White space as Python's str.split() sees it: the Unicode White_Space
# property plus the four ASCII information separators.
_WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
_EDGE_CLASS = "[" + "".join("\\" + c for c in EDGE_PUNCTUATION) + "]"
_EDGE_RUNS = f"^{_EDGE_CLASS}+|{_EDGE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(raw: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8; null bytes count as valid."""
    raw = col_of(raw)
    return F.coalesce(F.is_valid_utf8(raw.cast("string")), F.lit(True))


def decode_utf8(raw: str | Column) -> Column:
    """The decoded string, or null when the bytes are not well-formed UTF-8.

    No trimming, case change or normalisation; a byte-order mark is kept.
    """
    raw = col_of(raw)
    return F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string"))


def decode_utf8_strict(raw: str | Column) -> Column:
    """The decoded string; the query fails on the first malformed value."""
    return F.validate_utf8(col_of(raw).cast("string"))


def decode_utf8_replacing(raw: str | Column) -> Column:
    """The decoded string with each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(raw).cast("string"))


def sequence_tokens(text: str | Column) -> Column:
    """Words as the sequence encoder sees them.

    Lower-case with full Unicode case mapping, turn every filter character
    into a space, split on the space character only and drop empty strings.
    Apostrophes stay inside words (``isn't``), other characters are untouched.
    """
    text = F.coalesce(col_of(text), F.lit(""))
    spaced = F.translate(F.lower(text), SEQUENCE_FILTERS, " " * len(SEQUENCE_FILTERS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def sentiment_tokens(text: str | Column) -> Column:
    """Tokens as the lexicon scorer sees them, case preserved.

    Split on white space, drop one-character tokens, then strip leading and
    trailing ASCII punctuation unless fewer than two characters would remain
    (so emoticons such as ``:)`` survive).
    """
    text = F.coalesce(col_of(text), F.lit(""))
    pieces = F.filter(F.split(text, _WHITESPACE_RUN, -1), lambda t: F.length(t) > 1)

    pairs = F.transform(pieces, lambda t: F.struct(t.alias("t"), F.regexp_replace(t, _EDGE_RUNS, "").alias("s")))
    return F.transform(pairs, lambda p: F.when(F.length(p["s"]) < 2, p["t"]).otherwise(p["s"]))


def lexicon_hit_tokens(text: str | Column) -> Column:
    """The scorer's tokens, lower-cased: what a lexicon lookup compares."""
    return F.transform(sentiment_tokens(text), F.lower)


def is_all_caps(token: Column) -> Column:
    """True when the token has a cased letter and no lower-case one."""
    return (token == F.upper(token)) & (token != F.lower(token))


def count_char(text: Column, ch: str) -> Column:
    """How often one character occurs in the text."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour that holds an instant."""
    micros = F.unix_micros(col_of(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)
