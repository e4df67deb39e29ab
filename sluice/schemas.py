"""Fixed schemas of the loader's control tables and lineage columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a feed definition, in registry order.
CONFIG_FIELDS = [
    ("config_id", T.LongType()),
    ("source_name", T.StringType()),
    ("file_name_pattern", T.StringType()),
    ("file_format", T.StringType()),
    ("delimiter_name", T.StringType()),
    ("header_flag", T.BooleanType()),
    ("infer_schema_flag", T.BooleanType()),
    ("source_path", T.StringType()),
    ("target_catalog", T.StringType()),
    ("target_schema", T.StringType()),
    ("target_table", T.StringType()),
    ("load_type", T.StringType()),
    ("archive_path", T.StringType()),
    ("error_path", T.StringType()),
    ("active_flag", T.BooleanType()),
]
CONFIG_COLUMNS = [name for name, _ in CONFIG_FIELDS]
# The 14 attributes a config delivery sets for a feed (all but the key).
CONFIG_ATTRIBUTES = CONFIG_COLUMNS[1:]
# Columns a feed definition must fill.
REQUIRED_COLUMNS = [
    "config_id", "source_name", "file_name_pattern", "file_format",
    "source_path", "target_catalog", "target_schema", "target_table",
    "load_type",
]
BOOLEAN_CONFIG_COLUMNS = ["header_flag", "infer_schema_flag", "active_flag"]

CONFIG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CONFIG_FIELDS])
REGISTRY_SCHEMA = T.StructType(
    CONFIG_SCHEMA.fields
    + [T.StructField("created_timestamp", T.TimestampType(), True),
       T.StructField("updated_timestamp", T.TimestampType(), True)])
REGISTRY_COLUMNS = REGISTRY_SCHEMA.fieldNames()

AUDIT_SCHEMA = T.StructType([
    T.StructField("audit_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("start_timestamp", T.TimestampType()),
    T.StructField("end_timestamp", T.TimestampType()),
    T.StructField("records_read", T.LongType()),
    T.StructField("records_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("processed_timestamp", T.TimestampType()),
])
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()

# Lineage columns appended to every loaded row, in this order.
LINEAGE_COLUMNS = [
    "_source_file_name", "_source_file_path", "_config_id", "_run_id",
    "_ingestion_timestamp",
]

# A directory listing: one row per entry one level below a directory.
LISTING_SCHEMA = T.StructType([
    T.StructField("entry_path", T.StringType()),
    T.StructField("dir_path", T.StringType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
# Which directories a listing could see.
LISTED_DIRS_SCHEMA = T.StructType([
    T.StructField("dir_path", T.StringType()),
    T.StructField("reachable", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
])
# Raw text content: one row per physical line of a landed file.
LINES_SCHEMA = T.StructType([
    T.StructField("dir_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Statuses of an audit row.
SUCCESS, FAILED, SKIPPED = "SUCCESS", "FAILED", "SKIPPED"
# Write modes a feed may ask for.
LOAD_TYPES = ("APPEND", "OVERWRITE")
# File formats the loader reads.
FILE_FORMATS = ("CSV", "JSON", "PARQUET")
