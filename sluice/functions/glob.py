"""Glob patterns as Java regular expressions, so matching runs inside the JVM.

A pattern is translated once per feed (an Arrow-batched pandas UDF over the
small feed table); file names are then matched with ``rlike`` in a join.
Glob rules: ``*`` any run of characters, ``?`` one character, ``[seq]`` one
character in seq, ``[!seq]`` one not in seq (ranges such as ``a-z`` allowed);
anything else is literal and there is no escape character. A ``[`` without a
closing ``]`` is literal.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lit(ch: str) -> str:
    return ch if ch.isalnum() and ch.isascii() else "\\x{%x}" % ord(ch)


def _char_class(body: str, negate: bool) -> str:
    parts = []
    k = 0
    while k < len(body):
        if k + 2 < len(body) and body[k + 1] == "-":
            lo, hi = body[k], body[k + 2]
            if lo <= hi:
                parts.append(f"{_lit(lo)}-{_lit(hi)}")
            k += 3
        else:
            parts.append(_lit(body[k]))
            k += 1
    if not parts:
        return "." if negate else "(?!)"
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


def glob_to_regex(pattern: str | None) -> str | None:
    """Translate a glob into an anchored Java regex matching whole names."""
    if pattern is None:
        return None
    out, i, n = [], 0, len(pattern)
    while i < n:
        ch = pattern[i]
        i += 1
        if ch == "*":
            if not out or out[-1] != ".*":
                out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append(_lit("["))
            else:
                body = pattern[i:j]
                i = j + 1
                negate = body.startswith("!")
                out.append(_char_class(body[1:] if negate else body, negate))
        else:
            out.append(_lit(ch))
    return "(?s)^" + "".join(out) + "\\z"


@F.pandas_udf(T.StringType())
def _glob_regex_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(glob_to_regex, na_action="ignore")


def glob_regex(pattern: Column) -> Column:
    """Column of anchored Java regexes for a column of glob patterns."""
    return _glob_regex_udf(pattern)


# Ship these helpers with the UDFs themselves, so Python workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
