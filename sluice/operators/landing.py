"""Operators over the landing area: discover, match, claim and decide.

The listing (``entries``) grows with the data; the registry does not. Joins
therefore put the registry-derived side on the build side (broadcast after a
size check) and stream the listing through without shuffling it. Aggregates
that regroup the listing by file path use partial aggregation, so a hot
directory never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.glob import glob_regex
from ..functions.text import as_timestamp, clean_dir, is_blank, strip_whitespace, utc_date
from . import registry as reg


def feed_dirs(registry: DataFrame, dirs: DataFrame) -> DataFrame:
    """Distinct directories of active feeds that the listing reached."""
    paths = (reg.active_feeds(registry)
             .select(clean_dir("source_path").alias("dir_path"))
             .where(F.col("dir_path").isNotNull()).distinct())
    ok = dirs.where(F.col("reachable") == F.lit(True)).select("dir_path")
    return paths.join(ok, "dir_path", "left_semi")


def listed_files(entries: DataFrame) -> DataFrame:
    """Distinct file entries of a listing (repeated listing rows collapse)."""
    return (entries.where(F.col("is_dir") == F.lit(False))
            .select(F.col("entry_path").alias("file_path"), "dir_path",
                    F.col("entry_name").alias("file_name"), "size_bytes", "modified_at")
            .dropDuplicates(["file_path"]))


def discover_files(registry: DataFrame, dirs: DataFrame, entries: DataFrame) -> DataFrame:
    """Files (not subdirectories) directly inside a reachable directory of an
    active feed; one row per distinct path."""
    wanted = feed_dirs(registry, dirs)
    files = entries.where(F.col("is_dir") == F.lit(False)).join(wanted, "dir_path", "left_semi")
    return listed_files(files)


def feeds_with_regex(registry: DataFrame, dirs: DataFrame) -> DataFrame:
    """Usable feeds (active, directory OK, pattern not blank) with the
    pattern translated once into an anchored regex."""
    feeds = reg.usable_feeds(registry, dirs)
    return feeds.withColumn("name_regex", glob_regex(F.lower(strip_whitespace("file_name_pattern"))))


def match_file_pattern(registry: DataFrame, dirs: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (feed, file) pair where the lower-cased name matches the feed's
    glob. A file may match several feeds."""
    feeds = (
        feeds_with_regex(registry, dirs).select("config_id", F.col("path").alias("dir_path"), "name_regex"))
    files = discover_files(registry, dirs, entries)
    return (files.join(feeds, "dir_path")
            .where(F.expr("lower(file_name) rlike name_regex"))
            .drop("name_regex"))


def assign_files_to_feeds(registry: DataFrame, dirs: DataFrame, entries: DataFrame) -> DataFrame:
    """Each matched file claimed by the lowest matching config id."""
    matches = match_file_pattern(registry, dirs, entries)
    return (matches.groupBy("file_path", "dir_path", "file_name", "size_bytes", "modified_at")
            .agg(F.min("config_id").alias("config_id"),
                 F.count(F.lit(1)).cast("int").alias("n_matching")))


def overlapping_feed_claims(registry: DataFrame, dirs: DataFrame, entries: DataFrame) -> DataFrame:
    """Files matched by two or more feeds: who claims each, who loses it."""
    matches = match_file_pattern(registry, dirs, entries)
    grouped = matches.groupBy("file_path").agg(
        F.min("config_id").alias("claimed_by"),
        F.sort_array(F.collect_set("config_id")).alias("_ids"))
    return (grouped.where(F.size("_ids") >= 2)
            .select("file_path", "claimed_by",
                    F.filter("_ids", lambda x: x != F.col("claimed_by")).alias("others")))


def feeds_without_files(registry: DataFrame, dirs: DataFrame, claimed: DataFrame) -> DataFrame:
    """Usable feeds that claim no file, as SKIPPED feed-level outcomes."""
    feeds = reg.usable_feeds(registry, dirs)
    return (feeds.join(claimed.select("config_id").distinct(), "config_id", "left_anti")
            .select("config_id",
                    F.col("file_name_pattern").alias("source_file"),
                    "source_path",
                    F.lit("SKIPPED").alias("status"),
                    F.lit(0).cast("bigint").alias("records_read"),
                    F.lit(0).cast("bigint").alias("records_written")))


def classify_feed_outcomes(registry: DataFrame, dirs: DataFrame, claimed: DataFrame) -> DataFrame:
    """Each active feed's feed-level outcome and reason; NONE when its files
    get their own rows. The path is checked before the pattern."""
    paths = reg.check_source_paths(registry, dirs)
    has_files = claimed.select("config_id").distinct().withColumn("_has", F.lit(True))
    f = paths.join(has_files, "config_id", "left")
    rules = [
        (F.col("path_status") == "BLANK", "FAILED", "BLANK_PATH"),
        (F.col("path_status") == "UNAVAILABLE", "SKIPPED", "PATH_UNAVAILABLE"),
        (is_blank("file_name_pattern"), "FAILED", "BLANK_PATTERN"),
        (F.col("_has").isNull(), "SKIPPED", "NO_FILES"),
        (F.col("load_type").isNull(), "FAILED", "NULL_LOAD_TYPE"),
    ]
    outcome, reason = F.lit("NONE"), F.lit(None).cast("string")
    for cond, out, why in reversed(rules):
        outcome = F.when(cond, out).otherwise(outcome)
        reason = F.when(cond, why).otherwise(reason)
    return f.withColumn("outcome", outcome).withColumn("reason", reason).drop("_has")


def orphan_landing_files(registry: DataFrame, dirs: DataFrame, entries: DataFrame,
                         claimed: DataFrame) -> DataFrame:
    """Files in reachable directories that no active feed claims, and why."""
    ok = dirs.where(F.col("reachable") == F.lit(True)).select("dir_path")
    files = listed_files(entries.join(ok, "dir_path", "left_semi"))
    unclaimed = files.join(claimed.select("file_path"), "file_path", "left_anti")
    feed_paths = (
        reg.check_source_paths(registry, dirs).where(F.col("path").isNotNull())
        .select(F.col("path").alias("dir_path")).distinct().withColumn("_fed", F.lit(True)))
    return (unclaimed.join(feed_paths, "dir_path", "left")
            .select("file_path", "dir_path",
                    F.when(F.col("_fed"), "NO_MATCH").otherwise("NO_FEED_DIR").alias("reason")))


def successful_paths(audit: DataFrame) -> DataFrame:
    """Distinct (config_id, source_path) with at least one SUCCESS row."""
    return (audit.where(F.col("status") == "SUCCESS")
            .select("config_id", F.col("source_path").alias("file_path")).distinct())


def skip_processed(claimed: DataFrame, audit: DataFrame) -> DataFrame:
    """LOAD or SKIP per claimed file: SKIP when the same feed already loaded
    the same path successfully. Failed and skipped attempts never block."""
    done = successful_paths(audit).withColumn("_done", F.lit(True))
    return (claimed.join(done, ["config_id", "file_path"], "left")
            .withColumn("action", F.when(F.col("_done"), "SKIP").otherwise("LOAD"))
            .drop("_done"))


def name_date(file_name) -> F.Column:
    """The business date in a file's name: the first run of exactly eight
    digits, read as yyyyMMdd. NULL without one."""
    digits = F.regexp_extract(file_name, "(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def late_file_arrivals(entries: DataFrame, min_days: int = 2) -> DataFrame:
    """Files that arrived more than ``min_days`` after the business date in
    their name."""
    files = listed_files(entries)
    dated = files.select(
        "file_path",
        name_date("file_name").alias("name_date"),
        utc_date("modified_at").alias("arrived"))
    return (dated.where(F.col("name_date").isNotNull())
            .withColumn("days_late", F.datediff("arrived", "name_date"))
            .where(F.col("days_late") > min_days))


def missing_delivery_dates(registry: DataFrame, claimed: DataFrame, audit: DataFrame) -> DataFrame:
    """Per active feed, the stretches of business dates between its first and
    last delivery for which no file ever came.

    Deliveries are the files a feed claims now and those it loaded before.
    Only distinct dates are sorted, so a feed with many files is no burden."""
    loaded = audit.where(F.col("status") == "SUCCESS").select("config_id", F.col("source_file").alias("file_name"))
    dates = (claimed.select("config_id", "file_name").unionByName(loaded)
             .select("config_id", name_date("file_name").alias("day")).where(F.col("day").isNotNull()).distinct()
             .join(reg.active_feeds(registry).select("config_id").distinct(), "config_id", "left_semi"))
    following = F.lead("day").over(Window.partitionBy("config_id").orderBy("day"))
    return (dates.withColumn("following", following).withColumn("n_days", F.datediff("following", "day") - 1)
            .where(F.col("n_days") > 0)
            .select("config_id", F.date_add("day", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"), "n_days"))


def landing_backlog(decided: DataFrame, as_of) -> DataFrame:
    """Per feed: files waiting to load, their bytes, the oldest and its wait."""
    waiting = decided.where(F.col("action") == "LOAD")
    agg = waiting.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("oldest"))
    micros = F.unix_micros(as_timestamp(as_of)) - F.unix_micros("oldest")
    return agg.withColumn("max_wait_hours", F.floor(micros / F.lit(3_600_000_000)).cast("bigint"))
