"""History jobs: the audit log and target lineage, read as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hist
from ..operators import registry as reg
from ..sources.tables import read_tables
from .params import latest_run_id, listing_time


def success_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger behind skipping reloads: SUCCESS rows per feed and path."""
    return hist.success_count(read_tables(spark, folder).audit)


def run_audit(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One run's audit rows (default: the run processed last)."""
    t = read_tables(spark, folder)
    return hist.run_audit(t.audit, run_id or latest_run_id(t))


def audit_timeline(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.audit_timeline(t.audit, run_id or latest_run_id(t))


def audit_append(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Outcome rows as they would be appended: error text cut, time stamped."""
    t = read_tables(spark, folder)
    return hist.truncate_errors(t.audit, now if now is not None else listing_time(t))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hist.run_summary(read_tables(spark, folder).audit)


def error_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hist.error_class_summary(read_tables(spark, folder).audit)


def top_error_classes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.top_error_classes(read_tables(spark, folder).audit, 10)


def latest_file_status(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.latest_file_status(t.audit, t.registry)


def audit_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return hist.audit_duplicates(read_tables(spark, folder).audit)


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.feed_health_daily(t.audit, t.registry)


def stale_feeds(spark: SparkSession, folder: str, as_of=None, days: int = 7) -> DataFrame:
    t = read_tables(spark, folder)
    as_of = as_of if as_of is not None else listing_time(t)
    return hist.stale_feeds(t.audit, t.registry, as_of, days).select(
        "config_id", "source_name", "last_success", "days_since")


def retry_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.retry_success_rate(t.audit, t.registry)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.reconcile_counts(t.audit, t.target_rows)


def unaudited_target_loads(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return hist.unaudited_target_loads(t.target_rows, t.audit)


def existing_tables(target_rows: DataFrame) -> DataFrame:
    """Target tables that exist: those holding any loaded rows, split into
    catalog, schema and table name."""
    parts = F.split("target_table", r"\.", 3)
    return (target_rows.select("target_table").distinct()
            .select("target_table",
                    F.element_at(parts, 1).alias("target_catalog"),
                    F.element_at(parts, 2).alias("target_schema"),
                    F.try_element_at(parts, F.lit(3)).alias("table_name")))


def list_target_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables existing in each schema active feeds write to; a schema never
    written lists as empty rather than failing."""
    t = read_tables(spark, folder)
    schemas = reg.distinct_target_schemas(t.registry)
    return (existing_tables(t.target_rows).join(schemas, ["target_catalog", "target_schema"])
            .select("target_catalog", "target_schema", "table_name").distinct())


def preview_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured target: whether it exists, its rows and files."""
    t = read_tables(spark, folder)
    names = reg.active_feeds(t.registry).select(reg.target_name().alias("target_name")).distinct()
    held = t.target_rows.groupBy(F.col("target_table").alias("target_name")).agg(
        F.sum("row_count").alias("_rows"), F.countDistinct("source_file_path").alias("_files"))
    return (names.join(held, "target_name", "left")
            .select("target_name", F.col("_rows").isNotNull().alias("present"),
                    F.coalesce("_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("_files", F.lit(0)).cast("bigint").alias("n_files")))


# Reference SQL (DuckDB) for the history reports, used to test them.

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_LATEST_RUN = """(SELECT run_id FROM audit_history GROUP BY run_id
                  ORDER BY max(processed_timestamp) DESC, run_id DESC LIMIT 1)"""
_FILE_LEVEL = """(a.source_path IS DISTINCT FROM NULL AND NOT coalesce(a.source_path = (
    SELECT c.source_path FROM ingestion_config c WHERE c.config_id = a.config_id), false))"""
_FILE_LEVEL_ALL = """NOT coalesce(a.source_path = (
    SELECT c.source_path FROM ingestion_config c WHERE c.config_id = a.config_id), false)"""

SUCCESS_COUNT_SQL = """
SELECT config_id, source_path, count(*) AS n_success FROM audit_history
WHERE status = 'SUCCESS' GROUP BY ALL
"""

RUN_AUDIT_SQL = f"SELECT * FROM audit_history WHERE run_id = {_LATEST_RUN}"

AUDIT_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_timestamp ASC NULLS LAST, config_id ASC NULLS LAST,
            source_path ASC NULLS LAST, status ASC NULLS LAST) AS INTEGER) AS seq,
       start_timestamp, config_id, source_path, status, records_written
FROM audit_history WHERE run_id = {_LATEST_RUN}
"""

AUDIT_APPEND_SQL = """
SELECT audit_id, run_id, config_id, source_name, source_file, source_path, target_table, load_type,
       start_timestamp, end_timestamp, records_read, records_written, status,
       left(error_message, 4000) AS error_message,
       (SELECT max(listed_at) FROM landing_dirs) AS processed_timestamp
FROM audit_history
"""

RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'SKIPPED') AS n_skipped,
       sum(records_written) FILTER (WHERE status = 'SUCCESS') AS rows_written,
       min(start_timestamp) AS first_start, max(end_timestamp) AS last_end
FROM (SELECT DISTINCT * FROM audit_history) GROUP BY run_id
"""

ERROR_CLASS_SUMMARY_SQL = f"""
SELECT trim(split_part(error_message, ':', 1), {_WS}) AS error_class, count(*) AS n_rows,
       count(DISTINCT config_id) AS n_feeds, min(start_timestamp) AS first_seen,
       max(start_timestamp) AS last_seen
FROM (SELECT DISTINCT * FROM audit_history) WHERE status = 'FAILED' GROUP BY 1
"""

TOP_ERROR_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, error_class) AS INTEGER) AS seq, error_class, n_rows
FROM ({ERROR_CLASS_SUMMARY_SQL}) WHERE error_class IS NOT NULL
ORDER BY n_rows DESC, error_class LIMIT 10
"""

LATEST_FILE_STATUS_SQL = f"""
WITH f AS (SELECT * FROM audit_history a WHERE {_FILE_LEVEL_ALL}),
r AS (SELECT *, row_number() OVER (PARTITION BY config_id, source_path ORDER BY
        start_timestamp DESC NULLS LAST, processed_timestamp DESC NULLS LAST,
        CASE status WHEN 'FAILED' THEN 3 WHEN 'SUCCESS' THEN 2 WHEN 'SKIPPED' THEN 1 ELSE 0 END DESC) AS rn,
        count(DISTINCT run_id) OVER (PARTITION BY config_id, source_path) AS n_attempts
      FROM f)
SELECT config_id, source_path, status, run_id, start_timestamp, n_attempts FROM r WHERE rn = 1
"""

AUDIT_DUPLICATES_SQL = """
SELECT audit_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_history b WHERE b.audit_id = a.audit_id)) AS n_distinct,
       list_sort(list(DISTINCT status)) AS statuses, count(DISTINCT status) > 1 AS conflicting
FROM audit_history a GROUP BY audit_id HAVING count(*) >= 2
"""

FEED_HEALTH_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM audit_history),
m AS (SELECT a.*, {_FILE_LEVEL_ALL} AS fl, CAST(timezone('UTC', start_timestamp) AS DATE) AS load_day FROM d a)
SELECT config_id, load_day,
       count(*) FILTER (WHERE fl AND status = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE fl AND status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE fl AND status = 'SKIPPED') AS n_skipped,
       coalesce(sum(records_written) FILTER (WHERE fl AND status = 'SUCCESS'), 0) AS rows_loaded,
       count(*) FILTER (WHERE NOT fl AND status = 'SKIPPED') AS n_feed_skips
FROM m GROUP BY config_id, load_day HAVING count(*) FILTER (WHERE fl) > 0
"""

STALE_FEEDS_SQL = f"""
WITH as_of_time AS (SELECT max(listed_at) AS t FROM landing_dirs),
ok AS (SELECT a.config_id, max(a.end_timestamp) AS last_success FROM audit_history a
       WHERE {_FILE_LEVEL_ALL} AND a.status = 'SUCCESS' AND a.end_timestamp <= (SELECT t FROM as_of_time)
       GROUP BY a.config_id)
SELECT c.config_id, c.source_name, ok.last_success,
       CAST(floor((epoch_us((SELECT t FROM as_of_time)) - epoch_us(ok.last_success)) / 86400000000.0) AS INTEGER)
         AS days_since
FROM ingestion_config c LEFT JOIN ok USING (config_id)
WHERE c.active_flag AND (ok.last_success IS NULL
      OR ok.last_success < (SELECT t FROM as_of_time) - INTERVAL 7 DAY)
"""

RETRY_SUCCESS_RATE_SQL = f"""
WITH f AS (SELECT * FROM audit_history a WHERE {_FILE_LEVEL_ALL}),
p AS (SELECT config_id, source_path,
             min(start_timestamp) FILTER (WHERE status = 'FAILED') AS first_fail,
             count(*) FILTER (WHERE status = 'FAILED') AS n_fail,
             max(start_timestamp) FILTER (WHERE status = 'SUCCESS') AS last_ok
      FROM f GROUP BY ALL)
SELECT config_id, count(*) AS n_failed_paths,
       count(*) FILTER (WHERE last_ok > first_fail) AS n_recovered,
       count(*) FILTER (WHERE last_ok > first_fail) / count(*) AS rate
FROM p WHERE n_fail > 0 GROUP BY config_id
"""

RECONCILE_COUNTS_SQL = """
WITH ok AS (SELECT run_id, config_id, source_path, max(records_read) AS records_read FROM audit_history
            WHERE status = 'SUCCESS' AND load_type = 'APPEND' GROUP BY ALL),
held AS (SELECT run_id, config_id, source_file_path AS source_path, sum(row_count) AS in_target
         FROM target_file_rows GROUP BY ALL)
SELECT ok.run_id, ok.config_id, ok.source_path, ok.records_read,
       CAST(coalesce(held.in_target, 0) AS BIGINT) AS in_target,
       coalesce(held.in_target, 0) IS DISTINCT FROM ok.records_read AS mismatch
FROM ok LEFT JOIN held ON ok.run_id = held.run_id AND ok.config_id = held.config_id
  AND ok.source_path = held.source_path
"""

UNAUDITED_TARGET_LOADS_SQL = """
WITH loads AS (
  SELECT t.target_table, t.source_file_path, t.run_id, t.config_id, sum(t.row_count) AS r,
         EXISTS (SELECT 1 FROM audit_history a WHERE a.status = 'SUCCESS' AND a.run_id = t.run_id
                 AND a.config_id = t.config_id AND a.source_path = t.source_file_path) AS ok
  FROM target_file_rows t GROUP BY ALL)
SELECT target_table, source_file_path, count(DISTINCT run_id) AS n_loads, CAST(sum(r) AS BIGINT) AS total_rows,
       coalesce(list_sort(list(DISTINCT run_id) FILTER (WHERE NOT ok)), []) AS unaudited_runs
FROM loads GROUP BY ALL
HAVING count(DISTINCT run_id) > 1 OR count(*) FILTER (WHERE NOT ok) > 0
"""

LIST_TARGET_TABLES_SQL = """
WITH s AS (SELECT DISTINCT target_catalog, target_schema FROM ingestion_config WHERE active_flag),
e AS (SELECT DISTINCT split_part(target_table, '.', 1) AS c, split_part(target_table, '.', 2) AS sc,
             CASE WHEN len(string_split(target_table, '.')) >= 3
                  THEN array_to_string(string_split(target_table, '.')[3:], '.') END AS table_name
      FROM target_file_rows)
SELECT DISTINCT s.target_catalog, s.target_schema, e.table_name
FROM e JOIN s ON e.c = s.target_catalog AND e.sc = s.target_schema
"""

PREVIEW_TARGETS_SQL = """
WITH n AS (SELECT DISTINCT concat_ws('.', target_catalog, target_schema, target_table) AS target_name
           FROM ingestion_config WHERE active_flag),
h AS (SELECT target_table, sum(row_count) AS r, count(DISTINCT source_file_path) AS f
      FROM target_file_rows GROUP BY 1)
SELECT n.target_name, h.r IS NOT NULL AS present, CAST(coalesce(h.r, 0) AS BIGINT) AS n_rows,
       coalesce(h.f, 0) AS n_files
FROM n LEFT JOIN h ON h.target_table = n.target_name
"""
