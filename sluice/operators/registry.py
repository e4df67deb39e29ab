"""Operators over the feed registry: selection, cleaning, routing, ordering.

The registry is small (one row per feed), so these are cheap projections and
filters; they feed every planning step, usually as the broadcast side of a
join with the much larger listing or content tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_dir, col_, is_blank, strip_spaces, strip_whitespace

# Delimiter names a feed may use, and the character each stands for.
DELIMITER_NAMES = {"COMMA": ",", "PIPE": "|", "TAB": "\t", "SEMICOLON": ";"}
# Raw characters a feed may give instead of a name.
DELIMITER_CHARS = [",", "|", "\t", ";"]

UPPER_COLUMNS = ["source_name", "file_format", "delimiter_name", "load_type"]
PATH_COLUMNS = ["source_path", "archive_path", "error_path"]


def active_feeds(registry: DataFrame) -> DataFrame:
    """Feeds that run: active flag true; false and NULL are dropped."""
    return registry.where(F.col("active_flag") == F.lit(True))


def normalize_config(registry: DataFrame) -> DataFrame:
    """Trim (spaces only) and upper-case name, format, delimiter and mode;
    trim the three paths. Idempotent."""
    changes = {c: F.upper(strip_spaces(c)) for c in UPPER_COLUMNS}
    changes.update({c: strip_spaces(c) for c in PATH_COLUMNS})
    return registry.withColumns(changes)


def file_reader(file_format) -> F.Column:
    """The reader a format selects: CSV, JSON or PARQUET, else NULL."""
    fmt = F.upper(strip_whitespace(file_format))
    return F.when(fmt.isin("CSV", "JSON", "PARQUET"), fmt)


def delimiter_char(delimiter_name) -> F.Column:
    """The character a delimiter name or raw character stands for, or NULL."""
    named = F.try_element_at(
        F.create_map(*[x for k, v in DELIMITER_NAMES.items() for x in (F.lit(k), F.lit(v))]),
        F.upper(strip_whitespace(delimiter_name)))
    raw = F.when(col_(delimiter_name).isin(*DELIMITER_CHARS), col_(delimiter_name))
    return F.coalesce(named, raw)


def resolve_delimiter(registry: DataFrame) -> DataFrame:
    """For active CSV feeds: the delimiter character and whether it is valid."""
    csv = active_feeds(registry).where(file_reader("file_format") == "CSV")
    return csv.select(
        "config_id",
        delimiter_char("delimiter_name").alias("delimiter"),
    ).withColumn("valid", F.col("delimiter").isNotNull())


def write_mode(load_type) -> F.Column:
    return F.upper(strip_whitespace(load_type))


def route_to_target(registry: DataFrame) -> DataFrame:
    """Each active feed's three-part target name and write mode."""
    mode = write_mode("load_type")
    return active_feeds(registry).select(
        "config_id",
        F.concat_ws(".", "target_catalog", "target_schema", "target_table").alias("target_name"),
        mode.alias("mode"),
        F.coalesce(mode.isin("APPEND", "OVERWRITE"), F.lit(False)).alias("valid"),
    )


def target_name() -> F.Column:
    return F.concat_ws(".", "target_catalog", "target_schema", "target_table")


def feeds_in_order(registry: DataFrame) -> DataFrame:
    """The registry in config id order, with its 1-based position."""
    # A single global ordering over a registry-sized table: one partition is
    # the honest plan for a sequence number, and the registry is small.
    w = Window.orderBy(F.col("config_id").asc_nulls_last())
    return registry.withColumn("seq", F.row_number().over(w))


def distinct_target_schemas(registry: DataFrame) -> DataFrame:
    return active_feeds(registry).select("target_catalog", "target_schema").distinct()


def distinct_target_tables(registry: DataFrame) -> DataFrame:
    return (active_feeds(registry)
            .groupBy("target_catalog", "target_schema", "target_table")
            .agg(F.count(F.lit(1)).alias("n_feeds")))


def check_source_paths(registry: DataFrame, dirs: DataFrame) -> DataFrame:
    """Classify each active feed's directory: OK, BLANK or UNAVAILABLE.

    ``dirs`` is what a listing could see (``dir_path``, ``reachable``).
    Nothing is created. Paths compare exactly.
    """
    feeds = active_feeds(registry).withColumn("path", clean_dir("source_path"))
    reachable = (dirs.where(F.col("reachable") == F.lit(True))
                 .select(F.col("dir_path").alias("path")).distinct()
                 .withColumn("_ok", F.lit(True)))
    joined = feeds.join(reachable, "path", "left")
    status = (F.when(F.col("path").isNull() | (F.col("path") == ""), "BLANK")
              .when(F.col("_ok"), "OK").otherwise("UNAVAILABLE"))
    return joined.withColumn("path_status", status).drop("_ok")


def usable_feeds(registry: DataFrame, dirs: DataFrame) -> DataFrame:
    """Active feeds whose directory is OK and whose pattern is not blank."""
    return (check_source_paths(registry, dirs)
            .where((F.col("path_status") == "OK") & ~is_blank("file_name_pattern")))
