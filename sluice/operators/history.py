"""Operators over the audit log and target lineage: ledgers and health reports.

The audit log grows with every run. All reports here are grouped
aggregations with partial (map-side) aggregation; none collects a group.
"File-level" rows name a file; feed-level rows carry the feed's configured
directory in ``source_path``, which is how the two are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_timestamp, strip_whitespace, utc_date
from ..schemas import AUDIT_COLUMNS
from . import registry as reg


def distinct_rows(audit: DataFrame) -> DataFrame:
    """Exact repeated audit rows collapse to one."""
    return audit.select(*AUDIT_COLUMNS).distinct()


def mark_file_level(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``file_level``: the row's source_path differs from the path stored
    for its feed (a NULL on either side never equals)."""
    paths = registry.select("config_id", F.col("source_path").alias("_feed_path"))
    joined = audit.join(paths, "config_id", "left")
    return joined.withColumn(
        "file_level", ~F.coalesce(F.col("source_path") == F.col("_feed_path"), F.lit(False))
    ).drop("_feed_path")


def success_count(audit: DataFrame) -> DataFrame:
    return (audit.where(F.col("status") == "SUCCESS")
            .groupBy("config_id", "source_path").agg(F.count(F.lit(1)).alias("n_success")))


def run_audit(audit: DataFrame, run_id: str) -> DataFrame:
    return audit.where(F.col("run_id") == F.lit(run_id)).select(*AUDIT_COLUMNS)


def audit_timeline(audit: DataFrame, run_id: str) -> DataFrame:
    """One run's rows in time order with a 1-based position. A run is a
    bounded set of rows, so one ordered window over it is fine."""
    from pyspark.sql import Window
    rows = run_audit(audit, run_id)
    order = [F.col("start_timestamp").asc_nulls_last(), F.col("config_id").asc_nulls_last(),
             F.col("source_path").asc_nulls_last(), F.col("status").asc_nulls_last()]
    return (rows.withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("seq", "start_timestamp", "config_id", "source_path", "status",
                    "records_written").orderBy("seq"))


def truncate_errors(audit: DataFrame, now, max_chars: int = 4000) -> DataFrame:
    """Outcomes as appended to the audit log: error text cut to ``max_chars``
    code points and a processing time stamp."""
    return audit.select(*AUDIT_COLUMNS).withColumns({
        "error_message": F.when(F.col("error_message").isNotNull(),
                                F.substring("error_message", 1, max_chars)),
        "processed_timestamp": as_timestamp(now),
    })


def run_summary(audit: DataFrame) -> DataFrame:
    a = distinct_rows(audit)
    status = F.col("status")
    return a.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == "SUCCESS").alias("n_success"),
        F.count_if(status == "FAILED").alias("n_failed"),
        F.count_if(status == "SKIPPED").alias("n_skipped"),
        F.sum(F.when(status == "SUCCESS", F.col("records_written"))).alias("rows_written"),
        F.min("start_timestamp").alias("first_start"),
        F.max("end_timestamp").alias("last_end"))


def error_class(message) -> F.Column:
    """The text before the first ':' (all of it if none), whitespace trimmed."""
    msg = F.col(message) if isinstance(message, str) else message
    return strip_whitespace(F.substring_index(msg, ":", 1))


def error_class_summary(audit: DataFrame) -> DataFrame:
    failed = distinct_rows(audit).where(F.col("status") == "FAILED")
    return failed.withColumn("error_class", error_class("error_message")).groupBy("error_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("config_id").alias("n_feeds"),
        F.min("start_timestamp").alias("first_seen"),
        F.max("start_timestamp").alias("last_seen"))


def top_error_classes(audit: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent error classes (a ranking over the distinct
    classes, which are few; the limit is the report)."""
    from pyspark.sql import Window
    classes = error_class_summary(audit).where(F.col("error_class").isNotNull())
    w = Window.orderBy(F.col("n_rows").desc(), F.col("error_class").asc())
    return (classes.withColumn("seq", F.row_number().over(w).cast("int"))
            .where(F.col("seq") <= k).select("seq", "error_class", "n_rows").orderBy("seq"))


def latest_file_status(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """Each file path's latest outcome: greatest start (NULL lowest), then
    greatest processing time, then FAILED over SUCCESS over SKIPPED."""
    rows = mark_file_level(audit, registry).where("file_level")
    rank = F.when(F.col("status") == "FAILED", 3).when(F.col("status") == "SUCCESS", 2) \
        .when(F.col("status") == "SKIPPED", 1).otherwise(0)
    # max_by over a struct ordering key keeps this a partial aggregation.
    key = F.struct(F.coalesce(F.unix_micros("start_timestamp"), F.lit(-(2**62))).alias("s"),
                   F.coalesce(F.unix_micros("processed_timestamp"), F.lit(-(2**62))).alias("p"),
                   rank.alias("r"))
    latest = F.max_by(F.struct("status", "run_id", "start_timestamp"), key)
    return (rows.groupBy("config_id", "source_path")
            .agg(latest.alias("_l"), F.countDistinct("run_id").alias("n_attempts"))
            .select("config_id", "source_path", "_l.status", "_l.run_id", "_l.start_timestamp",
                    "n_attempts"))


def audit_duplicates(audit: DataFrame) -> DataFrame:
    a = audit.select(*AUDIT_COLUMNS)
    per_row = a.groupBy(*AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return (per_row.groupBy("audit_id").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sort_array(F.collect_set("status")).alias("statuses"))
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.size("statuses") > 1))


def feed_health_daily(audit: DataFrame, registry: DataFrame) -> DataFrame:
    rows = mark_file_level(distinct_rows(audit), registry).withColumn(
        "load_day", utc_date("start_timestamp"))
    st = F.col("status")
    fl = F.col("file_level")
    agg = rows.groupBy("config_id", "load_day").agg(
        F.count_if(fl).alias("_n_file"),
        F.count_if(fl & (st == "SUCCESS")).alias("n_success"),
        F.count_if(fl & (st == "FAILED")).alias("n_failed"),
        F.count_if(fl & (st == "SKIPPED")).alias("n_skipped"),
        F.coalesce(F.sum(F.when(fl & (st == "SUCCESS"), F.col("records_written"))),
                   F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count_if(~fl & (st == "SKIPPED")).alias("n_feed_skips"))
    return agg.where(F.col("_n_file") > 0).drop("_n_file")


def stale_feeds(audit: DataFrame, registry: DataFrame, as_of, days: int = 7) -> DataFrame:
    as_of = as_timestamp(as_of)
    ok = (mark_file_level(audit, registry)
          .where(F.col("file_level") & (F.col("status") == "SUCCESS") & (F.col("end_timestamp") <= as_of))
          .groupBy("config_id").agg(F.max("end_timestamp").alias("last_success")))
    feeds = reg.active_feeds(registry).select("config_id", "source_name").join(ok, "config_id", "left")
    micros = F.unix_micros(as_of) - F.unix_micros("last_success")
    return (feeds.where(F.col("last_success").isNull()
                        | (F.col("last_success") < as_of - F.make_dt_interval(F.lit(days))))
            .withColumn("days_since", F.floor(micros / F.lit(86_400_000_000)).cast("int")))


def retry_success_rate(audit: DataFrame, registry: DataFrame) -> DataFrame:
    rows = mark_file_level(audit, registry).where("file_level")
    per_path = rows.groupBy("config_id", "source_path").agg(
        F.min(F.when(F.col("status") == "FAILED", F.col("start_timestamp"))).alias("_first_fail"),
        F.count_if(F.col("status") == "FAILED").alias("_n_fail"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("start_timestamp"))).alias("_last_ok"))
    failed = per_path.where(F.col("_n_fail") > 0)
    recovered = F.coalesce(F.col("_last_ok") > F.col("_first_fail"), F.lit(False))
    return (failed.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_failed_paths"),
        F.count_if(recovered).alias("n_recovered"))
        .withColumn("rate", F.col("n_recovered") / F.col("n_failed_paths")))


def reconcile_counts(audit: DataFrame, target_rows: DataFrame) -> DataFrame:
    ok = (audit.where((F.col("status") == "SUCCESS") & (F.col("load_type") == "APPEND"))
          .groupBy("run_id", "config_id", "source_path")
          .agg(F.max("records_read").alias("records_read")))
    held = (target_rows.groupBy("run_id", "config_id", F.col("source_file_path").alias("source_path"))
            .agg(F.sum("row_count").alias("in_target")))
    out = ok.join(held, ["run_id", "config_id", "source_path"], "left").withColumn(
        "in_target", F.coalesce("in_target", F.lit(0)).cast("bigint"))
    return out.withColumn("mismatch", ~F.col("in_target").eqNullSafe(F.col("records_read")))


def unaudited_target_loads(target_rows: DataFrame, audit: DataFrame) -> DataFrame:
    loads = target_rows.groupBy("target_table", "source_file_path", "run_id", "config_id").agg(
        F.sum("row_count").alias("_rows"))
    ok = (audit.where(F.col("status") == "SUCCESS")
          .select("run_id", "config_id", F.col("source_path").alias("source_file_path"))
          .distinct().withColumn("_ok", F.lit(True)))
    marked = loads.join(ok, ["run_id", "config_id", "source_file_path"], "left")
    per_path = marked.groupBy("target_table", "source_file_path").agg(
        F.countDistinct("run_id").alias("n_loads"),
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("_ok").isNull(), F.col("run_id")))))
        .alias("unaudited_runs"))
    return per_path.where((F.col("n_loads") > 1) | (F.size("unaudited_runs") > 0))
