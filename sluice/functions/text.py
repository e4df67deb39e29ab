"""Column expressions for text handling: trimming, line endings, field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(col_(c))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def clean_dir(c) -> Column:
    """A configured directory as compared with listings: whitespace and
    trailing '/' removed."""
    return F.regexp_replace(strip_whitespace(c), "/+$", "")


def strip_cr(c) -> Column:
    """Drop one trailing carriage return, which belongs to a CRLF line break."""
    return F.regexp_replace(col_(c), "\r$", "")


def is_blank(c) -> Column:
    """NULL, empty, or whitespace only."""
    return col_(c).isNull() | (strip_whitespace(c) == "")


def split_fields(line, delimiter) -> Column:
    """Split a delimited line into raw fields.

    A quote opens a field only at the field's start, and closes it only before
    a delimiter or the end of the line; delimiters in between belong to the
    field. A quote left open runs to the end of the line. Quotes elsewhere are
    plain characters.
    """
    line, delimiter = col_(line), col_(delimiter)
    literal = F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))
    pattern = F.concat(literal, F.lit('("(?:[^"]++|"")*+(?:"(?='), literal, F.lit("|\\z)|\\z)|[^"), literal, F.lit("]*+)"))
    return F.regexp_extract_all(F.concat(delimiter, line), pattern, F.lit(1))


def unquote(x: Column) -> Column:
    """A field wholly in '"' quotes loses them and has doubled quotes made single."""
    wholly = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(wholly, inner).otherwise(x)


def record_fields(line, delimiter) -> Column:
    """Fields of one CSV record: split outside quotes, then unquoted."""
    return F.transform(split_fields(line, delimiter), unquote)


def empty_as_null(x: Column) -> Column:
    return F.when(x == "", F.lit(None)).otherwise(x)


def utc_date(ts) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_stamp(ts) -> Column:
    """``yyyyMMdd_HHmmss`` in UTC, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    hours, minutes, seconds = (F.lpad(F.floor(part).cast("string"), 2, "0")
                               for part in (second / 3600, second % 3600 / 60, second % 60))
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"), hours, minutes, seconds)


def as_timestamp(value) -> Column:
    """A timestamp column from a Column, a datetime or an ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")
