"""Landing-area jobs: which files exist, which feed claims them, what waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing as land
from ..session import materialize
from ..sources.tables import LoaderTables, read_tables
from .params import listing_time


def claimed_files(t: LoaderTables) -> DataFrame:
    """The manifest: every claimed file with its feed, computed once."""
    return materialize(land.assign_files_to_feeds(t.registry, t.dirs, t.entries))


def decided_files(t: LoaderTables) -> DataFrame:
    return land.skip_processed(claimed_files(t), t.audit)


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly inside the reachable directories of active feeds."""
    t = read_tables(spark, folder)
    return land.discover_files(t.registry, t.dirs, t.entries).select(
        "file_path", "dir_path", "file_name", "size_bytes", "modified_at")


def match_file_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed and file whose name fits the feed's glob."""
    t = read_tables(spark, folder)
    return land.match_file_pattern(t.registry, t.dirs, t.entries).select("config_id", "file_path")


def assign_files_to_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched file with the one feed that claims it."""
    t = read_tables(spark, folder)
    return claimed_files(t).select("file_path", "config_id", "file_name", "size_bytes",
                                   "modified_at", "n_matching")


def overlapping_feed_claims(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return land.overlapping_feed_claims(t.registry, t.dirs, t.entries)


def feeds_without_files(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return land.feeds_without_files(t.registry, t.dirs, claimed_files(t))


def classify_feed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return land.classify_feed_outcomes(t.registry, t.dirs, claimed_files(t)).select(
        "config_id", "outcome", "reason")


def orphan_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return land.orphan_landing_files(t.registry, t.dirs, t.entries, claimed_files(t))


def skip_processed(spark: SparkSession, folder: str) -> DataFrame:
    """LOAD or SKIP for every claimed file."""
    t = read_tables(spark, folder)
    return decided_files(t).select("file_path", "config_id", "action")


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return land.late_file_arrivals(t.entries).select("file_path", "name_date", "arrived", "days_late")


def missing_delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each feed's deliveries, by the dates in its file names."""
    t = read_tables(spark, folder)
    return land.missing_delivery_dates(t.registry, land.assign_files_to_feeds(t.registry, t.dirs, t.entries), t.audit)


def landing_backlog(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per feed, what waits to be loaded as of the listing time."""
    t = read_tables(spark, folder)
    as_of = as_of if as_of is not None else listing_time(t)
    return land.landing_backlog(decided_files(t), as_of).select(
        "config_id", "n_files", "total_bytes", "oldest", "max_wait_hours")


# Reference SQL (DuckDB) for the landing reports, used to test them.

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

_USABLE_FEEDS = f"""
usable AS (
  SELECT c.config_id, regexp_replace(trim(c.source_path, {_WS}), '/+$', '') AS path,
         lower(trim(c.file_name_pattern, {_WS})) AS pat
  FROM ingestion_config c
  WHERE c.active_flag AND trim(coalesce(c.file_name_pattern, ''), {_WS}) <> ''
    AND EXISTS (SELECT 1 FROM landing_dirs d
                WHERE d.reachable AND d.dir_path = regexp_replace(trim(c.source_path, {_WS}), '/+$', ''))),
files AS (
  SELECT DISTINCT entry_path AS file_path, dir_path, entry_name AS file_name, size_bytes, modified_at
  FROM landing_entries e
  WHERE NOT is_dir AND dir_path IN (SELECT path FROM usable)),
matches AS (
  SELECT u.config_id, f.* FROM usable u JOIN files f ON f.dir_path = u.path
  WHERE lower(f.file_name) GLOB u.pat),
claimed AS (
  SELECT file_path, min(config_id) AS config_id, any_value(file_name) AS file_name,
         any_value(size_bytes) AS size_bytes, any_value(modified_at) AS modified_at,
         CAST(count(*) AS INTEGER) AS n_matching
  FROM matches GROUP BY file_path)
"""

DISCOVER_FILES_SQL = f"""
WITH dirs AS (
  SELECT DISTINCT regexp_replace(trim(source_path, {_WS}), '/+$', '') AS p
  FROM ingestion_config WHERE active_flag)
SELECT DISTINCT entry_path AS file_path, dir_path, entry_name AS file_name, size_bytes, modified_at
FROM landing_entries
WHERE NOT is_dir AND dir_path IN (SELECT p FROM dirs)
  AND dir_path IN (SELECT dir_path FROM landing_dirs WHERE reachable)
"""

MATCH_FILE_PATTERN_SQL = f"WITH {_USABLE_FEEDS} SELECT config_id, file_path FROM matches"

ASSIGN_FILES_TO_FEEDS_SQL = f"""WITH {_USABLE_FEEDS}
SELECT file_path, config_id, file_name, size_bytes, modified_at, n_matching FROM claimed"""

OVERLAPPING_FEED_CLAIMS_SQL = f"""WITH {_USABLE_FEEDS}
SELECT file_path, min(config_id) AS claimed_by,
       list_sort(list(config_id) FILTER (WHERE config_id <> (SELECT min(config_id) FROM matches m2
                                                            WHERE m2.file_path = matches.file_path))) AS others
FROM matches GROUP BY file_path HAVING count(*) >= 2"""

FEEDS_WITHOUT_FILES_SQL = f"""WITH {_USABLE_FEEDS}
SELECT c.config_id, c.file_name_pattern AS source_file, c.source_path, 'SKIPPED' AS status,
       CAST(0 AS BIGINT) AS records_read, CAST(0 AS BIGINT) AS records_written
FROM ingestion_config c JOIN usable u USING (config_id)
WHERE c.config_id NOT IN (SELECT config_id FROM claimed)"""

SKIP_PROCESSED_SQL = f"""WITH {_USABLE_FEEDS}
SELECT file_path, config_id,
       CASE WHEN EXISTS (SELECT 1 FROM audit_history a WHERE a.status = 'SUCCESS'
                         AND a.config_id = claimed.config_id AND a.source_path = claimed.file_path)
            THEN 'SKIP' ELSE 'LOAD' END AS action
FROM claimed"""

LANDING_BACKLOG_SQL = f"""WITH {_USABLE_FEEDS},
pending AS (
  SELECT * FROM claimed c WHERE NOT EXISTS (
    SELECT 1 FROM audit_history a WHERE a.status = 'SUCCESS' AND a.config_id = c.config_id
    AND a.source_path = c.file_path))
SELECT config_id, count(*) AS n_files, sum(size_bytes) AS total_bytes, min(modified_at) AS oldest,
       CAST(floor((epoch_us((SELECT max(listed_at) FROM landing_dirs)) - epoch_us(min(modified_at)))
                  / 3600000000.0) AS BIGINT) AS max_wait_hours
FROM pending GROUP BY config_id"""

LATE_FILE_ARRIVALS_SQL = """
WITH f AS (
  SELECT DISTINCT entry_path AS file_path, entry_name FROM landing_entries WHERE NOT is_dir),
d AS (
  SELECT file_path,
         CAST(try_strptime(nullif(regexp_extract(entry_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''),
                           '%Y%m%d') AS DATE) AS name_date,
         (SELECT CAST(timezone('UTC', max(modified_at)) AS DATE) FROM landing_entries e
          WHERE e.entry_path = f.file_path) AS arrived
  FROM f)
SELECT file_path, name_date, arrived, CAST(arrived - name_date AS INTEGER) AS days_late
FROM d WHERE name_date IS NOT NULL AND arrived - name_date > 2
"""

MISSING_DELIVERY_DATES_SQL = f"""WITH {_USABLE_FEEDS},
names AS (
  SELECT config_id, file_name FROM claimed
  UNION SELECT config_id, source_file FROM audit_history WHERE status = 'SUCCESS'),
days AS (
  SELECT DISTINCT config_id, CAST(try_strptime(nullif(regexp_extract(
           file_name, '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), ''), '%Y%m%d') AS DATE) AS day
  FROM names WHERE config_id IN (SELECT config_id FROM ingestion_config WHERE active_flag)),
spans AS (SELECT config_id, min(day) AS first_day, max(day) AS last_day FROM days WHERE day IS NOT NULL GROUP BY config_id),
calendar AS (
  SELECT config_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
missing AS (
  SELECT config_id, day, day - CAST(row_number() OVER (PARTITION BY config_id ORDER BY day) AS INTEGER) AS stretch
  FROM (SELECT * FROM calendar EXCEPT SELECT * FROM days))
SELECT config_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY config_id, stretch"""
