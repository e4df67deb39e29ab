"""Strict JSON Lines checks and types.

Spark's JSON functions are lenient: they accept single quotes and ignore
trailing text after the first value. A record counts as parseable only when
the whole line is one JSON object, so the check runs a real JSON parser over
Arrow batches of lines (only lines of JSON feeds reach it).
"""

from __future__ import annotations

import json
import sys
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def object_keys(text: str | None) -> list[str] | None:
    """Top-level keys when ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return list(value.keys()) if isinstance(value, dict) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _object_keys_udf(lines: pd.Series) -> pd.Series:
    return lines.map(object_keys, na_action="ignore")


def json_object_keys(line: Column) -> Column:
    """Keys of a line that is one complete JSON object; NULL otherwise."""
    return _object_keys_udf(line)


# Types of JSON values --------------------------------------------------------------

# A type is a name (BOOLEAN, BIGINT, DOUBLE or STRING), a dict of field types, a list
# with one element type, or None where only nulls were seen.

def value_type(value):
    """The type of one parsed JSON value."""
    if isinstance(value, dict):
        return {k: value_type(v) for k, v in value.items()}
    if isinstance(value, list):
        return [reduce(merged_type, map(value_type, value), None)]
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int):
        return "BIGINT" if -(1 << 63) <= value < 1 << 63 else "STRING"
    return None if value is None else "DOUBLE" if isinstance(value, float) else "STRING"


def merged_type(a, b):
    """The narrowest type that holds values of both. The order of merging never matters."""
    if a is None or a == b:
        return b
    if b is None:
        return a
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: merged_type(a.get(k), b.get(k)) for k in sorted({*a, *b})}
    if isinstance(a, list) and isinstance(b, list):
        return [merged_type(a[0], b[0])]
    return "DOUBLE" if "STRING" not in (a, b) and {str(a), str(b)} == {"BIGINT", "DOUBLE"} else "STRING"


def type_ddl(kind) -> str:
    """A type as Spark writes it. Objects whose fields differ in case only, and those
    without fields, are kept as text."""
    if isinstance(kind, dict):
        if not kind or len({k.lower() for k in kind}) < len(kind):
            return "STRING"
        return "STRUCT<" + ", ".join(f"`{k.replace('`', '``')}`: {type_ddl(v)}" for k, v in kind.items()) + ">"
    return f"ARRAY<{type_ddl(kind[0])}>" if isinstance(kind, list) else kind or "STRING"


def object_types(objects: DataFrame) -> dict[int, dict | None]:
    """The merged type of each feed's JSON objects, given as (config_id, text); None for
    a feed with an object that is nested too deeply. Each task merges its own lines; the
    driver merges one small result of each task and feed."""
    def merge(batches):
        found, too_deep = {}, set()
        for batch in batches:
            for feed, text in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    found[feed] = merged_type(found.get(feed), value_type(json.loads(text)))
                except RecursionError:
                    too_deep.add(feed)
        rows = [(feed, None if feed in too_deep else json.dumps(found[feed])) for feed in {*found, *too_deep}]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                         names=["config_id", "found"])

    parts: dict[int, list] = {}
    for feed, found in objects.select("config_id", "text").mapInArrow(merge, "config_id long, found string").collect():
        parts.setdefault(feed, []).append(found and json.loads(found))
    return {feed: None if None in found else reduce(merged_type, found) for feed, found in parts.items()}


# Ship these helpers with the UDFs themselves, so Python workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
