"""A small landing area built row by row, run through the loader end to end.

All feeds, files and lines here are made up for the test.
"""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest

from sluice.operators.content import filled_fields
from sluice.plans.loading import RUN_COLUMNS, plan_run
from sluice.schemas import (AUDIT_SCHEMA, LINES_SCHEMA, LISTED_DIRS_SCHEMA, LISTING_SCHEMA,
                            REGISTRY_SCHEMA)
from sluice.sources.tables import LoaderTables

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)
NOW = dt.datetime(2026, 12, 31, 18, 0, 0)
L = "/land"


def feed(cid, name, pattern, fmt, delim, header, path, table, mode, active=True):
    return (cid, name, pattern, fmt, delim, header, False, path, "lake", "raw", table, mode,
            "/archive", "/error", active, T0, T0)


FEEDS = [
    feed(1, "SALES", "sales_*.csv", " csv ", "pipe", True, f"{L}/sales/", "sales", " append "),
    feed(2, "SALES_ALL", "*.csv", "CSV", "COMMA", True, f"{L}/sales", "sales_all", "APPEND"),
    feed(3, "PRODUCTS", "products_*.json", "JSON", None, None, f"{L}/products", "products", "OVERWRITE"),
    feed(4, "BROKEN", "x_*.csv", "XML", "COMMA", True, f"{L}/broken", "broken", "APPEND"),
    feed(5, "GONE", "*.csv", "CSV", "COMMA", True, f"{L}/missing", "gone", "APPEND"),
    feed(6, "BLANK", "  ", "CSV", "COMMA", True, f"{L}/sales", "blank", "APPEND"),
    feed(7, "OFF", "*.csv", "CSV", "COMMA", True, f"{L}/sales", "off", "APPEND", active=None),
]

FILES = {
    # name: lines
    (f"{L}/sales", "sales_20261201_1.csv"): ["id|qty|note", "1|5|a", "2|7|", "3|x|\"q|r\"\r", ""],
    (f"{L}/sales", "SALES_20261202_2.CSV"): ["QTY | id ", "9|4", "1|5|extra"],
    (f"{L}/sales", "sales_20261203_3.csv"): ["id|qty|note"],
    (f"{L}/sales", "sales_20261204_4.csv"): [],
    (f"{L}/sales", "sales_done.csv"): ["id|qty", "9|9"],
    (f"{L}/sales", "xsales_1.csv"): ["id|qty", "1|1"],
    (f"{L}/products", "products_a.json"): ['{"sku":"A","price":1.5}', 'not json', ''],
    (f"{L}/products", "products_b.json"): ['{"sku":"B","price":"2.5","brand":"Z"}', '{"sku":"C"}'],
    (f"{L}/products", "products_c.json"): ['{', '"sku": "D"', '}'],
    (f"{L}/broken", "x_1.csv"): ["a,b", "1,2"],
}


@pytest.fixture(scope="module")
def tables(spark):
    entries, lines = [], []
    for (d, name), content in FILES.items():
        size = len("\n".join(content).encode())
        entries.append((f"{d}/{name}", d, name, False, size, T0))
        lines += [(d, name, i + 1, x) for i, x in enumerate(content)]
    entries.append(entries[0])  # the same file listed twice
    entries.append((f"{L}/sales/sub", f"{L}/sales", "sub", True, 0, T0))
    dirs = [(f"{L}/sales", True, NOW), (f"{L}/products", True, NOW), (f"{L}/broken", True, NOW)]
    audit = [("a1", "r0", 1, "SALES", "sales_done.csv", f"{L}/sales/sales_done.csv", "lake.raw.sales",
              "APPEND", T0, T0, 1, 1, "SUCCESS", None, T0)]
    return LoaderTables(
        registry=spark.createDataFrame(FEEDS, REGISTRY_SCHEMA),
        deliveries=spark.createDataFrame([], "delivery_id bigint, delivered_at timestamp, line_no int, line string"),
        dirs=spark.createDataFrame(dirs, LISTED_DIRS_SCHEMA),
        entries=spark.createDataFrame(entries, LISTING_SCHEMA),
        lines=spark.createDataFrame(lines, LINES_SCHEMA),
        parquet_rows=spark.createDataFrame([], "file_path string, schema_version int, meter_id bigint"),
        audit=spark.createDataFrame(audit, AUDIT_SCHEMA),
        target_rows=spark.createDataFrame([], "target_table string, source_file_name string, "
                                              "source_file_path string, config_id bigint, run_id string, "
                                              "ingested_at timestamp, row_count bigint"),
    )


def by_path(df):
    return {r["source_path"]: r for r in df.collect()}


def test_run_outcomes(spark, tables):
    rows = by_path(plan_run(tables, "run-1", NOW).audit.select(*RUN_COLUMNS))
    s = f"{L}/sales/"
    assert rows[s + "sales_20261201_1.csv"]["status"] == "SUCCESS"
    assert rows[s + "sales_20261201_1.csv"]["records_read"] == 3
    # Upper-case name matches the glob ignoring case; header names bind by name.
    assert rows[s + "SALES_20261202_2.CSV"]["records_written"] == 2
    # Header-only and zero-byte files fail with nothing read.
    for name in ("sales_20261203_3.csv", "sales_20261204_4.csv"):
        assert (rows[s + name]["status"], rows[s + name]["records_read"]) == ("FAILED", 0)
    # Already loaded by this feed: skipped, not failed.
    assert rows[s + "sales_done.csv"]["status"] == "SKIPPED"
    # The lower id claims files first; feed 2 gets only what feed 1 does not match.
    assert rows[s + "xsales_1.csv"]["config_id"] == 2
    # JSON without a delimiter loads; last good file wins an overwrite.
    p = f"{L}/products/"
    assert rows[p + "products_a.json"]["records_written"] == 0
    assert rows[p + "products_b.json"]["records_written"] == 2
    assert rows[p + "products_c.json"]["status"] == "FAILED"
    assert rows[p + "products_c.json"]["records_read"] == 3
    # Feed-level rows: bad format fails each file of the feed, missing
    # directory skips, blank pattern fails, inactive gives nothing.
    assert rows[f"{L}/broken/x_1.csv"]["status"] == "FAILED"
    assert rows[f"{L}/missing"]["status"] == "SKIPPED"
    assert rows[f"{L}/sales"]["status"] == "FAILED"
    assert all(r["config_id"] != 7 for r in rows.values())
    assert all((r["error_message"] is None) == (r["status"] == "SUCCESS") for r in rows.values())


def small_landing(spark, tables, feeds, files):
    """The same tables with other feeds and files (made up as well)."""
    entries = [(f"{d}/{n}", d, n, False, len("\n".join(c).encode()), T0) for (d, n), c in files.items()]
    lines = [(d, n, i + 1, x) for (d, n), c in files.items() for i, x in enumerate(c)]
    return replace(tables, registry=spark.createDataFrame(feeds, REGISTRY_SCHEMA),
                   dirs=spark.createDataFrame([(d, True, NOW) for d in sorted({d for d, _ in files})], LISTED_DIRS_SCHEMA),
                   entries=spark.createDataFrame(entries, LISTING_SCHEMA), lines=spark.createDataFrame(lines, LINES_SCHEMA))


def test_values_are_counted_per_file_and_place(spark):
    files = spark.createDataFrame([("/d", "a.csv", "/d/a.csv", ",", True), ("/d", "b.csv", "/d/b.csv", "|", False)],
                                  "dir_path string, file_name string, file_path string, delimiter string, has_header boolean")
    text = {"a.csv": ["x,y", "1,", "2,3", ""], "b.csv": ['"p|q"|', "r"]}
    lines = spark.createDataFrame([("/d", n, i + 1, x) for n, found in text.items() for i, x in enumerate(found)], LINES_SCHEMA)
    assert sorted(map(tuple, filled_fields(files, lines).collect())) == [("/d/a.csv", 1, 2), ("/d/a.csv", 2, 1), ("/d/b.csv", 1, 2)]
