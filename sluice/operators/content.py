"""Operators over file content: records, counts, readability and parsing.

Text files arrive as one row per physical line (``dir_path``, ``file_name``,
``line_no``, ``line``) and Parquet files as their rows keyed by ``file_path``.
Counts are taken per file with partial aggregation and then joined to the
claimed files; no file's lines are ever gathered into one row or one task.

Record rules shared by all readers:
* A trailing carriage return belongs to the line break and is dropped.
* CSV: every non-empty line is one record; with a header (NULL flag = no
  header) the first line is the header. Quoted line breaks are not joined.
* JSON: every line that is not blank is one record, parseable or not.
* Parquet: the file's rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_lines import json_object_keys
from ..functions.text import (empty_as_null, record_fields, split_fields, strip_cr,
                              strip_whitespace)
from . import registry as reg

FEED_COLUMNS = ["config_id", "source_name", "file_format", "delimiter_name", "header_flag",
                "infer_schema_flag", "target_catalog", "target_schema", "target_table",
                "load_type", "archive_path", "error_path", "source_path", "file_name_pattern"]

# Blank lines hold white space of any kind only. Searching for the first other character
# is far cheaper than trimming the whole line.
_NOT_BLANK = r"(?U)\S"
_LIKE_OBJECT = r"(?U)^\s*\{"


def with_feed(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Claimed files with their feed's reading and routing settings."""
    feeds = registry.select(
        *FEED_COLUMNS,
        reg.file_reader("file_format").alias("reader"),
        reg.delimiter_char("delimiter_name").alias("delimiter"),
        F.coalesce(F.col("header_flag"), F.lit(False)).alias("has_header"),
        reg.target_name().alias("target_name"),
        reg.write_mode("load_type").alias("mode"))
    return files.join(feeds, "config_id")


def file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of each given text file, with the file's columns and the
    line without its trailing carriage return as ``text``."""
    return (lines.join(files, ["dir_path", "file_name"])
            .withColumn("text", strip_cr("line")))


def csv_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of CSV files: non-empty lines that are not the header."""
    fl = file_lines(files, lines)
    return fl.where((F.col("text") != "") & ~(F.col("has_header") & (F.col("line_no") == 1)))


def csv_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV file with a header: the header names, split like records,
    trimmed of whitespace and lower-cased."""
    fl = file_lines(files.where("has_header"), lines).where(F.col("line_no") == 1)
    names = F.transform(record_fields(F.col("text"), F.col("delimiter")),
                        lambda x: F.lower(strip_whitespace(x)))
    return fl.select("file_path", names.alias("header"))


def column_names(header) -> F.Column:
    """Header names as column names: a blank or repeated one becomes ``_c`` and its
    position, so no field is lost."""
    return F.transform(header, lambda name, i: F.when(
        (name == "") | (F.array_position(header, name) <= i), F.concat(F.lit("_c"), i.cast("string"))).otherwise(name))


def wrong_delimiter_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV files that their feed's delimiter would read as a single column,
    although another delimiter splits them.

    Looks at the first line that is not empty, outside quotes. ``files`` are
    claimed CSV files with a valid delimiter."""
    text = strip_cr("line")
    first = (lines.select("dir_path", "file_name", "line_no", text.alias("text")).where(F.col("text") != "")
             .groupBy("dir_path", "file_name").agg(F.min(F.struct("line_no", "text")).alias("first")))
    bare = F.regexp_replace("first.text", '"[^"]*("|$)', "")
    # Sorted by count, then by the order of the delimiters.
    counts = F.array(*[F.struct((F.length(bare) - F.length(F.replace(bare, F.lit(c)))).alias("n"), F.lit(-i).alias("place"),
                                F.lit(c).alias("delimiter")) for i, c in enumerate((",", "|", "\t", ";"))])
    own = F.length("bare") - F.length(F.replace("bare", "delimiter"))
    return (files.join(first.select("dir_path", "file_name", bare.alias("bare"), F.array_max(counts).alias("likely")),
                       ["dir_path", "file_name"])
            .where((own == 0) & (F.col("likely.n") > 0))
            .select("file_path", "config_id", "delimiter", F.col("likely.delimiter").alias("likely_delimiter"),
                    (F.col("likely.n") + 1).cast("int").alias("n_columns")))


def json_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of JSON files (non-blank lines) with their top-level keys when
    the line is one complete JSON object (NULL keys: corrupt record)."""
    fl = file_lines(files, lines).where(F.col("text").rlike(_NOT_BLANK))
    return fl.withColumn("keys", json_object_keys(F.col("text")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per text file: non-empty lines, non-empty first lines, and lines that
    are not blank. Counted where the lines lie, before any join."""
    text = strip_cr("line")
    return lines.groupBy("dir_path", "file_name").agg(
        F.count_if(text != "").alias("_filled"),
        F.count_if((text != "") & (F.col("line_no") == 1)).alias("_filled_first"),
        F.count_if(text.rlike(_NOT_BLANK)).alias("_not_blank"))


def object_counts(lines: DataFrame) -> DataFrame:
    """Per text file: lines that are one complete JSON object. Only lines that
    begin like an object reach the parser."""
    text = strip_cr("line")
    return (lines.where(text.rlike(_LIKE_OBJECT))
            .select("dir_path", "file_name", json_object_keys(text).alias("_keys"))
            .groupBy("dir_path", "file_name").agg(F.count("_keys").alias("parsed_records")))


def file_facts(files: DataFrame, lines: DataFrame, parquet_rows: DataFrame) -> DataFrame:
    """Per claimed file (with feed settings): reader, readable, records and,
    for JSON, how many records parse as objects.

    Content is counted per file first and only the counts are joined. Spark
    drops the counts, scans included, that a caller does not select."""
    file = ["dir_path", "file_name"]
    rows = parquet_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("_pq_rows"))
    out = (files.join(line_counts(lines), file, "left").join(object_counts(lines), file, "left")
           .join(rows, "file_path", "left"))
    readable = (F.when(F.col("reader").isNull(), False)
                .when(F.col("reader") == "PARQUET", F.coalesce(F.col("_pq_rows") > 0, F.lit(False)))
                .otherwise(True))
    records = F.coalesce(
        F.when(F.col("reader") == "CSV", F.col("_filled") - F.when(F.col("has_header"), F.col("_filled_first")).otherwise(0))
        .when(F.col("reader") == "JSON", F.col("_not_blank"))
        .when(F.col("reader") == "PARQUET", F.col("_pq_rows")), F.lit(0)).cast("bigint")
    return (out.withColumn("readable", readable)
            .withColumn("records", F.when(readable, records))
            .withColumn("parsed_records",
                        F.when(F.col("reader") == "JSON", F.coalesce("parsed_records", F.lit(0))))
            .drop("_filled", "_filled_first", "_not_blank", "_pq_rows"))


def scan_by_format(facts: DataFrame) -> DataFrame:
    return facts.select("config_id", "file_path", "reader", "readable")


def count_records(facts: DataFrame) -> DataFrame:
    return facts.where("readable").select("file_path", "config_id", "records")


def bind_by_header(records: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """Records with their fields bound to header names (after trimming and
    lower-casing), so reordered headers align; absent columns read NULL,
    short records are NULL-padded and extra fields dropped."""
    joined = records.join(headers, "file_path", "left").withColumn(
        "_fields", record_fields(F.col("text"), F.col("delimiter")))
    bound = {}
    for c in columns:
        pos = F.array_position(F.col("header"), F.lit(c))
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        bound[c] = empty_as_null(value)
    return joined.withColumns(bound).drop("_fields")


def csv_columns(files: DataFrame, lines: DataFrame, by: str = "target_name") -> DataFrame:
    """Per target, or per value of another column ``by`` of the files: every column its
    CSV files carry, ordered by first appearance (file name order, then header order);
    headerless files contribute ``_c0``, ``_c1``... by position."""
    headers = csv_headers(files, lines).withColumn("header", column_names(F.col("header")))
    named = files.join(headers, "file_path", "left")
    first = (csv_records(files.where(~F.col("has_header")), lines)
             .groupBy("file_path").agg(F.min_by(F.struct("text", "delimiter"), "line_no").alias("_first"))
             .select("file_path", F.size(split_fields(F.col("_first.text"), F.col("_first.delimiter"))).alias("_n")))
    named = named.join(first, "file_path", "left")
    cols = F.coalesce(F.col("header"), F.transform(
        F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1),
        lambda i: F.concat(F.lit("_c"), i.cast("string"))))
    exploded = named.select(by, "file_name", F.posexplode(cols).alias("_pos", "column_name"))
    return exploded.groupBy(by, "column_name").agg(
        F.min(F.struct("file_name", "_pos")).alias("_first"))


def csv_value(column: str):
    """A record's value for one target column: by header name, or by position
    in files without a header. Expects ``header`` and ``_fields``. Source names
    never become columns on the way, so they cannot replace the loader's own."""
    position = F.when(F.col("header").isNotNull(), F.array_position("header", F.lit(column)).cast("int"))
    if column.startswith("_c") and column[2:].isdigit():
        position = position.otherwise(F.lit(int(column[2:]) + 1))
    return empty_as_null(F.when(position > 0, F.try_element_at(F.col("_fields"), position)))


def csv_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV records with their file's ``header`` and their own ``_fields``."""
    headers = csv_headers(files, lines).withColumn("header", column_names(F.col("header")))
    return (csv_records(files, lines).join(headers, "file_path", "left")
            .withColumn("_fields", record_fields(F.col("text"), F.col("delimiter"))))


def csv_values(files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """CSV records of any number of feeds, each with its ``values`` in the order of its
    feed's columns (``columns``: config_id, names). Where a column stands is looked up
    once for each file: by header name, or by position in files without a header."""
    headers = csv_headers(files, lines).withColumn("header", column_names(F.col("header")))
    place = lambda name: F.when(F.col("header").isNotNull(), F.array_position("header", name).cast("int")).otherwise(
        F.regexp_extract(name, "^_c([0-9]+)$", 1).try_cast("int") + 1)
    laid_out = (files.select("dir_path", "file_name", "file_path", "config_id", "delimiter", "has_header")
                .join(headers, "file_path", "left").join(columns, "config_id")
                .withColumn("_places", F.transform("names", place)).drop("names", "header"))
    records = csv_records(laid_out, lines).withColumn("_fields", record_fields(F.col("text"), F.col("delimiter")))
    return records.select("config_id", "file_path", "file_name", F.transform(
        "_places", lambda p: F.when(p > 0, empty_as_null(F.try_element_at("_fields", p)))).alias("values"))


def filled_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV file and place in its records (from 1): in how many records the field there
    holds a value (file_path, place, n)."""
    records = csv_records(files.select("dir_path", "file_name", "file_path", "delimiter", "has_header"), lines)
    fields = records.select("file_path", F.posexplode(record_fields(F.col("text"), F.col("delimiter"))).alias("_i", "_v"))
    return (fields.where(F.col("_v") != "").groupBy("file_path", (F.col("_i") + 1).alias("place"))
            .agg(F.count(F.lit(1)).alias("n")))


def field_count_issues(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records whose field count differs from the file's expected count: the
    header's, or for files without one, the first record's."""
    recs = csv_records(files, lines).withColumn(
        "n_fields", F.size(split_fields(F.col("text"), F.col("delimiter"))).cast("int"))
    header = (file_lines(files.where("has_header"), lines).where(F.col("line_no") == 1)
              .select("file_path",
                      F.size(split_fields(F.col("text"), F.col("delimiter"))).cast("int")
                      .alias("_h")))
    first = (recs.where(~F.col("has_header")).groupBy("file_path")
             .agg(F.min_by("n_fields", "line_no").alias("_f")))
    out = (recs.join(header, "file_path", "left").join(first, "file_path", "left")
           .withColumn("expected", F.coalesce("_h", "_f")))
    return (out.where(F.col("n_fields") != F.col("expected"))
            .select("file_path", "line_no", "n_fields", "expected",
                    F.when(F.col("n_fields") < F.col("expected"), "SHORT")
                    .otherwise("LONG").alias("kind")))


# Type checks of CSV inference, tried in this order; the first that fits
# every non-NULL field of a column wins, else STRING.
_INT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_TS_Z_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _type_checks(v) -> list:
    is_int_text = v.rlike(_INT_TEXT)
    return [
        ("INT", is_int_text & v.try_cast("int").isNotNull()),
        ("BIGINT", is_int_text & v.try_cast("bigint").isNotNull()),
        ("DOUBLE", v.rlike(_DOUBLE_TEXT)),
        ("BOOLEAN", F.lower(v).isin("true", "false")),
        ("TIMESTAMP", v.rlike(_TS_TEXT) | v.rlike(_TS_Z_TEXT)),
        ("DATE", v.rlike(_DATE_TEXT)),
    ]


def infer_csv_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV file and column: the narrowest type fitting all its values.

    Columns are the header's names, or ``_c0``, ``_c1``... for files without
    a header (as many as the first record has fields). Each file is inferred
    alone; values are checked where they lie and only per-column verdicts are
    aggregated.
    """
    recs = csv_records(files, lines).withColumn(
        "_fields", record_fields(F.col("text"), F.col("delimiter")))
    headers = csv_headers(files, lines)
    first = (recs.where(~F.col("has_header")).groupBy("file_path")
             .agg(F.min_by(F.size("_fields"), "line_no").alias("_n")))
    cells = recs.select("file_path", F.posexplode("_fields").alias("_pos", "_v")).withColumn(
        "_v", empty_as_null(F.col("_v")))
    checks = _type_checks(F.col("_v"))
    per_col = cells.groupBy("file_path", "_pos").agg(
        F.count("_v").alias("_nn"),
        *[F.bool_and(F.when(F.col("_v").isNull(), True).otherwise(chk)).alias(f"_ok_{name}")
          for name, chk in checks])
    data_type = F.lit("STRING")
    for name, _ in reversed(checks):
        data_type = F.when(F.col(f"_ok_{name}"), name).otherwise(data_type)
    data_type = F.when(F.col("_nn") == 0, "STRING").otherwise(data_type)
    typed = per_col.select("file_path", (F.col("_pos") + 1).alias("col_pos"), data_type.alias("data_type"))
    named = (files.select("file_path").join(headers, "file_path", "left")
             .join(first, "file_path", "left"))
    names = named.select(
        "file_path",
        F.posexplode(F.coalesce(
            F.col("header"),
            F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.concat(F.lit("_c"), i.cast("string"))),
        )).alias("_p", "column_name")).withColumn("col_pos", F.col("_p") + 1)
    return (names.join(typed, ["file_path", "col_pos"], "left")
            .select("file_path", F.col("col_pos").cast("int"), "column_name",
                    F.coalesce("data_type", F.lit("STRING")).alias("data_type")))


def value_types(rows: DataFrame) -> DataFrame:
    """Per feed and place in its records' ``values``: the narrowest type that fits all
    values there (config_id, place from 0, data_type). Places without values have no row.
    Every check is a partial aggregate, so files combine in any order."""
    cells = rows.select("config_id", F.posexplode("values").alias("place", "_v")).where(F.col("_v").isNotNull())
    checks = _type_checks(F.col("_v"))
    fits = cells.groupBy("config_id", "place").agg(*[F.bool_and(check).alias(kind) for kind, check in checks])
    return fits.select("config_id", "place", F.coalesce(
        *[F.when(F.col(kind), kind) for kind, _ in checks], F.lit("STRING")).alias("data_type"))


# Fields of a product record, read from a JSON object.
PRODUCT_FIELDS = ["sku", "name", "price", "currency", "tags", "dims", "active",
                  "updated_at", "brand"]


def parse_products(records: DataFrame) -> DataFrame:
    """Typed product fields of JSON records; corrupt lines keep their text.

    Each field is first taken as raw JSON text, then converted on its own, so
    a price given as a numeric string still reads as a number.
    """
    raw = F.from_json(F.col("text"), ", ".join(f"`{c}` STRING" for c in PRODUCT_FIELDS))
    ok = F.col("keys").isNotNull()
    r = records.withColumn("_r", F.when(ok, raw))
    active = F.lower(F.col("_r.active"))
    return r.select(
        "file_path", "line_no",
        F.col("_r.sku").alias("sku"), F.col("_r.name").alias("name"),
        F.col("_r.price").try_cast("double").alias("price"),
        F.col("_r.currency").alias("currency"),
        F.from_json(F.col("_r.tags"), "ARRAY<STRING>").alias("tags"),
        F.from_json(F.col("_r.dims"), "w DOUBLE, h DOUBLE, d DOUBLE").alias("dims"),
        F.when(active == "true", True).when(active == "false", False).alias("active"),
        F.col("_r.updated_at").alias("updated_at"),
        F.col("_r.brand").alias("brand"),
        F.when(~ok, F.col("text")).alias("_corrupt_record"),
    )


def content_fingerprints(files: DataFrame, lines: DataFrame, parquet_rows: DataFrame) -> DataFrame:
    """A per-file fingerprint of content: text files line for line, Parquet
    files as a multiset of rows. A 64-bit and a 32-bit hash per item are
    summed (order-free, so partial aggregation applies) with the item count."""
    text = (files.where(F.col("reader").isin("CSV", "JSON"))
            .join(lines, ["dir_path", "file_name"])
            .select("file_path", F.xxhash64("line_no", "line").alias("_h1"),
                    F.hash("line_no", "line").alias("_h2")))
    values = [F.col(c) for c in parquet_rows.columns if c not in ("file_path", "schema_version")]
    # Hashes pass over NULLs, so each value's presence is hashed as well.
    values += [v.isNull() for v in values]
    pq = (parquet_rows.join(files.where(F.col("reader") == "PARQUET").select("file_path"), "file_path")
          .select("file_path", F.xxhash64(*values).alias("_h1"), F.hash(*values).alias("_h2")))
    items = text.unionByName(pq)
    return items.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"))
