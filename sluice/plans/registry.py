"""Registry jobs: each takes (spark, folder of loader tables) and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as reg
from ..schemas import CONFIG_COLUMNS, REGISTRY_COLUMNS
from ..session import fresh_folder, materialize
from ..sources.tables import read_tables
from .params import last_delivery_id


def active_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds that run this time: active flag true."""
    t = read_tables(spark, folder)
    return reg.active_feeds(t.registry).select("config_id", "source_name", "source_path", "load_type")


def normalize_config(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with names, formats, delimiters, modes and paths cleaned."""
    t = read_tables(spark, folder)
    return reg.normalize_config(t.registry).select(*CONFIG_COLUMNS)


def resolve_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """The split character of every active CSV feed, or invalid."""
    return reg.resolve_delimiter(read_tables(spark, folder).registry)


def route_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each active feed's target name and write mode."""
    return reg.route_to_target(read_tables(spark, folder).registry)


def feeds_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The registry in the order feeds run and claim files."""
    t = read_tables(spark, folder)
    return (reg.feeds_in_order(t.registry)
            .select(F.col("seq").cast("int"), "config_id", "source_name", "active_flag")
            .orderBy("seq"))


def distinct_target_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return reg.distinct_target_schemas(read_tables(spark, folder).registry)


def distinct_target_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reg.distinct_target_tables(read_tables(spark, folder).registry)


def check_source_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each active feed's landing directory is usable."""
    t = read_tables(spark, folder)
    return reg.check_source_paths(t.registry, t.dirs).select("config_id", "path", "path_status")


# Registration of config deliveries ------------------------------------------------


ROW_KEY = ["delivery_id", "line_no"]


# Reference SQL (DuckDB) for the registry reports, used to test them.

ACTIVE_FEEDS_SQL = """
SELECT config_id, source_name, source_path, load_type
FROM ingestion_config WHERE active_flag
"""

# Whitespace characters trimmed where a definition says "surrounding whitespace".
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

NORMALIZE_CONFIG_SQL = """
SELECT config_id, upper(trim(source_name, ' ')) AS source_name, file_name_pattern,
       upper(trim(file_format, ' ')) AS file_format, upper(trim(delimiter_name, ' ')) AS delimiter_name,
       header_flag, infer_schema_flag, trim(source_path, ' ') AS source_path, target_catalog,
       target_schema, target_table, upper(trim(load_type, ' ')) AS load_type,
       trim(archive_path, ' ') AS archive_path, trim(error_path, ' ') AS error_path, active_flag
FROM ingestion_config
"""

RESOLVE_DELIMITER_SQL = f"""
WITH f AS (
  SELECT config_id, delimiter_name AS d FROM ingestion_config
  WHERE active_flag AND upper(trim(file_format, {_WS})) = 'CSV'),
r AS (
  SELECT config_id,
         CASE upper(trim(d, {_WS}))
           WHEN 'COMMA' THEN ',' WHEN 'PIPE' THEN '|' WHEN 'TAB' THEN chr(9) WHEN 'SEMICOLON' THEN ';'
           ELSE CASE WHEN d IN (',', '|', chr(9), ';') THEN d END END AS delimiter
  FROM f)
SELECT config_id, delimiter, delimiter IS NOT NULL AS valid FROM r
"""

FEEDS_IN_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY config_id) AS INTEGER) AS seq, config_id, source_name, active_flag
FROM ingestion_config
"""

DISTINCT_TARGET_SCHEMAS_SQL = """
SELECT DISTINCT target_catalog, target_schema FROM ingestion_config WHERE active_flag
"""

DISTINCT_TARGET_TABLES_SQL = """
SELECT target_catalog, target_schema, target_table, count(*) AS n_feeds
FROM ingestion_config WHERE active_flag GROUP BY ALL
"""

ROUTE_TO_TARGET_SQL = f"""
SELECT config_id, concat_ws('.', target_catalog, target_schema, target_table) AS target_name,
       upper(trim(load_type, {_WS})) AS mode,
       coalesce(upper(trim(load_type, {_WS})) IN ('APPEND', 'OVERWRITE'), false) AS valid
FROM ingestion_config WHERE active_flag
"""

CHECK_SOURCE_PATHS_SQL = f"""
WITH f AS (
  SELECT config_id, regexp_replace(trim(source_path, {_WS}), '/+$', '') AS path
  FROM ingestion_config WHERE active_flag)
SELECT config_id, path,
       CASE WHEN path IS NULL OR path = '' THEN 'BLANK'
            WHEN EXISTS (SELECT 1 FROM landing_dirs d WHERE d.dir_path = f.path AND d.reachable) THEN 'OK'
            ELSE 'UNAVAILABLE' END AS path_status
FROM f
"""
