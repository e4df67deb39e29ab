"""Content jobs: what each claimed file holds, as its format's reader sees it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import content as ct
from ..schemas import LINEAGE_COLUMNS
from ..sources.tables import LoaderTables, read_tables
from ..functions.text import strip_whitespace
from .landing import _USABLE_FEEDS, _WS, claimed_files, decided_files
from .params import listing_time

# The point-of-sale feed and the columns its files carry.
POS_SOURCE_NAME = "POS_TRANSACTIONS"
POS_COLUMNS = ["txn_id", "store_id", "register_id", "sku", "qty", "unit_price", "txn_ts",
               "cashier_code", "promo_code"]


def claimed_with_feed(t: LoaderTables) -> DataFrame:
    return ct.with_feed(claimed_files(t), t.registry)


def decided_with_feed(t: LoaderTables) -> DataFrame:
    return ct.with_feed(decided_files(t), t.registry)


def facts(t: LoaderTables, files: DataFrame | None = None) -> DataFrame:
    files = files if files is not None else decided_with_feed(t)
    return ct.file_facts(files, t.lines, t.parquet_rows)


def valid_csv(files: DataFrame) -> DataFrame:
    return files.where((F.col("reader") == "CSV") & F.col("delimiter").isNotNull())


def pos_files(t: LoaderTables) -> DataFrame:
    files = valid_csv(decided_with_feed(t))
    return files.where(F.upper(strip_whitespace("source_name")) == POS_SOURCE_NAME)


def pos_records(t: LoaderTables) -> DataFrame:
    files = pos_files(t)
    return ct.bind_by_header(ct.csv_records(files, t.lines), ct.csv_headers(files, t.lines),
                             POS_COLUMNS)


def default_run_id(t: LoaderTables) -> str:
    """A run id derived from the listing time, so a rerun of a report over the
    same tables is reproducible."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"sluice-run:{listing_time(t).isoformat()}"))


def scan_by_format(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ct.scan_by_format(facts(t, claimed_with_feed(t)))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ct.count_records(facts(t, claimed_with_feed(t)))


def reject_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files to load that hold no records: FAILED, nothing read or written."""
    t = read_tables(spark, folder)
    f = facts(t)
    return (f.where((F.col("action") == "LOAD") & F.col("readable") & (F.col("records") == 0))
            .select("file_path", "config_id", F.lit("FAILED").alias("status"),
                    F.lit(0).cast("bigint").alias("records_read"),
                    F.lit(0).cast("bigint").alias("records_written")))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The point-of-sale feed's records as string columns bound by header name."""
    t = read_tables(spark, folder)
    return pos_records(t).select(F.col("file_path").alias("source_file_path"), *POS_COLUMNS)


def scan_csv_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept by permissive reading although their field count is off."""
    t = read_tables(spark, folder)
    return ct.field_count_issues(valid_csv(claimed_with_feed(t)), t.lines)


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Column types inferred per CSV file, for feeds that ask for inference."""
    t = read_tables(spark, folder)
    files = valid_csv(claimed_with_feed(t)).where(F.col("infer_schema_flag") == F.lit(True))
    with_records = ct.csv_records(files, t.lines).select("file_path").distinct()
    files = files.join(with_records, "file_path", "left_semi")
    return ct.infer_csv_types(files, t.lines)


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Product records from JSON Lines files, corrupt lines kept as text."""
    t = read_tables(spark, folder)
    files = claimed_with_feed(t).where(
        (F.col("reader") == "JSON") & F.col("target_table").startswith("products"))
    return ct.parse_products(ct.json_records(files, t.lines))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the readable Parquet files claimed by meter feeds."""
    t = read_tables(spark, folder)
    files = facts(t, claimed_with_feed(t)).where((F.col("reader") == "PARQUET") & F.col("readable"))
    cols = [c for c in t.parquet_rows.columns if c not in ("file_path", "schema_version")]
    return t.parquet_rows.join(files.select("file_path"), "file_path", "left_semi").select(
        "file_path", *cols)


def wrong_delimiter_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files that the configured delimiter would read as one column."""
    t = read_tables(spark, folder)
    return ct.wrong_delimiter_files(valid_csv(claimed_with_feed(t)), t.lines)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct header per CSV feed, how many files carry it, the first."""
    t = read_tables(spark, folder)
    files = valid_csv(claimed_with_feed(t)).where("has_header")
    headers = ct.csv_headers(files, t.lines).join(files.select("file_path", "config_id", "file_name"),
                                                  "file_path")
    return headers.groupBy("config_id", "header").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("file_name").alias("first_file"))


def json_key_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level field of parseable JSON records, per feed."""
    t = read_tables(spark, folder)
    files = claimed_with_feed(t).where(F.col("reader") == "JSON")
    recs = ct.json_records(files, t.lines).where(F.col("keys").isNotNull())
    keys = recs.select("config_id", "file_path", "file_name",
                       F.explode(F.array_distinct("keys")).alias("field"))
    return keys.groupBy("config_id", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("file_path").alias("n_files"),
        F.min("file_name").alias("first_file"))


def corrupt_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON file: records, records that do not parse, and all-corrupt."""
    t = read_tables(spark, folder)
    f = facts(t, claimed_with_feed(t).where(F.col("reader") == "JSON"))
    n_corrupt = F.col("records") - F.col("parsed_records")
    return f.select("file_path", F.col("records").alias("n_records"), n_corrupt.alias("n_corrupt"),
                    ((F.col("records") > 0) & (n_corrupt == F.col("records"))).alias("all_corrupt"))


def duplicate_content_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of one feed with byte-identical content, grouped."""
    t = read_tables(spark, folder)
    f = facts(t, claimed_with_feed(t)).where(F.col("readable") & (F.col("records") > 0))
    fp = ct.content_fingerprints(f, t.lines, t.parquet_rows).join(
        f.select("file_path", "config_id"), "file_path")
    key = ["config_id", "_n", "_s1", "_s2"]
    groups = (fp.groupBy(*key).agg(F.min("file_path").alias("first_path"),
                                   F.count(F.lit(1)).cast("int").alias("group_size"))
              .where(F.col("group_size") >= 2))
    return fp.join(groups, key).select("config_id", "file_path", "first_path", "group_size")


def rows_per_loaded_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and units each point-of-sale file to load brings."""
    t = read_tables(spark, folder)
    recs = pos_records(t).where(F.col("action") == "LOAD")
    qty = F.when(F.col("qty").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.col("qty").try_cast("bigint"))
    return recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(qty, F.lit(0))).cast("bigint").alias("qty_total"),
    ).withColumnRenamed("file_name", "source_file")


def add_lineage(spark: SparkSession, folder: str, run_id: str | None = None, now=None) -> DataFrame:
    """Point-of-sale records tagged with lineage, summarised per file."""
    from ..operators.loading import with_lineage
    t = read_tables(spark, folder)
    run_id = run_id or default_run_id(t)
    now = now if now is not None else listing_time(t)
    tagged = with_lineage(pos_records(t), run_id, now)
    return tagged.groupBy(*LINEAGE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))


# Reference SQL (DuckDB) for the content reports, used to test them.


_CLAIMED_CONTENT = f"""{_USABLE_FEEDS},
cf AS (
  SELECT cl.file_path, cl.config_id, f.dir_path, cl.file_name,
         CASE WHEN upper(trim(c.file_format, {_WS})) IN ('CSV', 'JSON', 'PARQUET')
              THEN upper(trim(c.file_format, {_WS})) END AS reader,
         coalesce(c.header_flag, false) AS hdr
  FROM claimed cl JOIN files f USING (file_path) JOIN ingestion_config c ON c.config_id = cl.config_id),
tl AS (
  SELECT cf.file_path,
         count(*) FILTER (WHERE (cf.reader = 'CSV' AND regexp_replace(l.line, '\\r$', '') <> ''
                                 AND NOT (cf.hdr AND l.line_no = 1))
                             OR (cf.reader = 'JSON'
                                 AND trim(regexp_replace(l.line, '\\r$', ''), {_WS}) <> '')) AS n
  FROM cf JOIN landed_lines l ON l.dir_path = cf.dir_path AND l.file_name = cf.file_name GROUP BY 1),
pq AS (SELECT file_path, count(*) AS n FROM meter_readings GROUP BY 1),
facts AS (
  SELECT cf.*, CASE WHEN cf.reader IS NULL THEN false WHEN cf.reader = 'PARQUET' THEN coalesce(pq.n, 0) > 0
                    ELSE true END AS readable,
         CASE WHEN cf.reader = 'PARQUET' THEN coalesce(pq.n, 0) ELSE coalesce(tl.n, 0) END AS records
  FROM cf LEFT JOIN pq USING (file_path) LEFT JOIN tl USING (file_path))"""

SCAN_BY_FORMAT_SQL = f"WITH {_CLAIMED_CONTENT} SELECT config_id, file_path, reader, readable FROM facts"

COUNT_RECORDS_SQL = f"WITH {_CLAIMED_CONTENT} SELECT file_path, config_id, records FROM facts WHERE readable"

REJECT_EMPTY_FILES_SQL = f"""WITH {_CLAIMED_CONTENT}
SELECT file_path, config_id, 'FAILED' AS status, CAST(0 AS BIGINT) AS records_read,
       CAST(0 AS BIGINT) AS records_written
FROM facts
WHERE readable AND records = 0 AND NOT EXISTS (
  SELECT 1 FROM audit_history a WHERE a.status = 'SUCCESS' AND a.config_id = facts.config_id
  AND a.source_path = facts.file_path)"""

WRONG_DELIMITER_FILES_SQL = f"""WITH {_USABLE_FEEDS},
csv AS (
  SELECT config_id, CASE upper(trim(delimiter_name, {_WS}))
           WHEN 'COMMA' THEN ',' WHEN 'PIPE' THEN '|' WHEN 'TAB' THEN chr(9) WHEN 'SEMICOLON' THEN ';'
           ELSE CASE WHEN delimiter_name IN (',', '|', chr(9), ';') THEN delimiter_name END END AS delimiter
  FROM ingestion_config WHERE upper(trim(file_format, {_WS})) = 'CSV'),
filled AS (
  SELECT dir_path || '/' || file_name AS file_path, line_no, regexp_replace(line, '\\r$', '') AS line FROM landed_lines),
firsts AS (SELECT file_path, min(struct_pack(line_no, line)).line AS line FROM filled WHERE line <> '' GROUP BY file_path),
bare AS (SELECT file_path, regexp_replace(line, '"[^"]*("|$)', '', 'g') AS line FROM firsts),
counted AS (
  SELECT file_path, d, place, len(line) - len(replace(line, d, '')) AS n
  FROM bare, (VALUES (',', 1), ('|', 2), (chr(9), 3), (';', 4)) v(d, place))
SELECT file_path, config_id, delimiter, o.d AS likely_delimiter, CAST(o.n + 1 AS INTEGER) AS n_columns
FROM claimed JOIN csv USING (config_id) JOIN counted o USING (file_path)
WHERE o.n > 0
  AND (SELECT n FROM counted c WHERE c.file_path = o.file_path AND c.d = delimiter) = 0
  AND NOT EXISTS (SELECT 1 FROM counted b WHERE b.file_path = o.file_path AND (b.n > o.n OR b.n = o.n AND b.place < o.place))"""
