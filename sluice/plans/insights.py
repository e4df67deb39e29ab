"""Insight jobs: estimates, anomalies, forecasts and failure analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import content as ct
from ..operators import insights as ins
from ..sources.tables import read_tables
from .content import claimed_with_feed, decided_with_feed, valid_csv
from .landing import claimed_files


def approx_rowcount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: estimated median, 90th and 99th percentile of records per
    successfully loaded file."""
    t = read_tables(spark, folder)
    return ins.rowcount_quantiles(t.audit, t.registry)


def approx_distinct_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Per Parquet meter file: rows and estimated distinct meters."""
    return ins.distinct_meters(read_tables(spark, folder).parquet_rows)


def row_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Files to load whose record count departs from the feed's history
    (robust z-score against the median and median absolute deviation)."""
    t = read_tables(spark, folder)
    files = decided_with_feed(t).where(F.col("action") == "LOAD")
    facts = ct.file_facts(files, t.lines, t.parquet_rows).where("readable")
    return ins.volume_anomalies(facts, ins.volume_fit(t.audit, t.registry))


def arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: when its next file should land and how large it should be."""
    t = read_tables(spark, folder)
    return ins.arrival_forecast(claimed_files(t))


def failure_prediction(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per file to load: the chance it fails, from the feed's failure history
    and traits known before reading (a zero-byte file cannot load; a feed
    whose format or delimiter is unusable fails every file)."""
    t = read_tables(spark, folder)
    files = decided_with_feed(t).where(F.col("action") == "LOAD")
    rates = ins.failure_rates(t.audit, t.registry)
    f = files.join(rates, "config_id", "left")
    certain = ((F.col("size_bytes") == 0) | F.col("reader").isNull()
               | ((F.col("reader") == "CSV") & F.col("delimiter").isNull())
               | ~F.coalesce(F.col("mode").isin("APPEND", "OVERWRITE"), F.lit(False)))
    p = F.when(certain, 1.0).otherwise(F.coalesce(F.col("p_feed"), F.lit(0.5)))
    return f.select("file_path", "config_id", "size_bytes", p.cast("double").alias("p_fail"),
                    (p >= threshold).alias("likely_fail"))


def near_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records resent across files of a CSV feed with edits: same record key
    (first field), different content, in two or more files."""
    t = read_tables(spark, folder)
    files = valid_csv(claimed_with_feed(t))
    recs = ct.csv_records(files, t.lines).withColumn("_f", ct.record_fields(F.col("text"), F.col("delimiter")))
    return ins.near_duplicates(recs)


def type_conflict_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files to load whose column values do not fit the types the target
    already holds, inferred from the files loaded into it before; siblings
    without a conflict still load."""
    t = read_tables(spark, folder)
    feeds = valid_csv(claimed_with_feed(t)).where(F.col("infer_schema_flag") == F.lit(True))
    loaded = t.target_rows.select(F.col("source_file_path").alias("file_path")).distinct()
    decided = decided_with_feed(t).select("file_path", "action")
    files = feeds.join(decided, "file_path")
    before = files.join(loaded, "file_path", "left_semi")
    pending = files.where(F.col("action") == "LOAD").join(loaded, "file_path", "left_anti")
    widest = F.max_by("data_type", F.array_position(
        F.array(*[F.lit(x) for x in ["INT", "BIGINT", "DOUBLE", "BOOLEAN", "TIMESTAMP", "DATE", "STRING"]]),
        F.col("data_type")))
    target_types = (ct.infer_csv_types(before, t.lines).join(before.select("file_path", "target_name"), "file_path")
                    .groupBy("target_name", "column_name").agg(widest.alias("target_type")))
    pending_types = ct.infer_csv_types(pending, t.lines).join(
        pending.select("file_path", "config_id", "target_name"), "file_path")
    checked = pending_types.join(target_types, ["target_name", "column_name"])
    conflicts = checked.where(~ins.type_fits(F.col("data_type"), F.col("target_type")))
    return conflicts.groupBy("file_path", "config_id", "target_name").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "column_name", "data_type", "target_type")))
        .alias("conflicts"))
