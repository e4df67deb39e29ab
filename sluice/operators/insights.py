"""Statistics over history and landing: sketches, robust fits, forecasts.

Quantiles use Spark's approximate percentile sketch (mergeable, partial
aggregation) or exact ``percentile_disc`` where a report needs exact ranks; both
keep per-group state proportional to distinct values, never to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import AUDIT_COLUMNS
from .history import mark_file_level


def success_values(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """records_read of file-level SUCCESS rows, exact repeats once."""
    rows = mark_file_level(audit.select(*AUDIT_COLUMNS).distinct(), registry)
    return rows.where(F.col("file_level") & (F.col("status") == "SUCCESS") & F.col("records_read").isNotNull())


def rowcount_quantiles(audit: DataFrame, registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    vals = success_values(audit, registry)
    q = F.percentile_approx("records_read", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("config_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "config_id", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_meters(parquet_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return parquet_rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("meter_id", rsd).cast("bigint").alias("approx_meters"))


def lower_median(col: str) -> F.Column:
    """The value at rank ceil(n/2) in ascending order (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def volume_fit(audit: DataFrame, registry: DataFrame, min_values: int = 10) -> DataFrame:
    """Per feed with at least ``min_values`` values: lower median m and the
    lower median absolute deviation from it."""
    vals = success_values(audit, registry).select("config_id", "records_read")
    m = (vals.groupBy("config_id").agg(F.count(F.lit(1)).alias("n"), lower_median("records_read").alias("m"))
         .where(F.col("n") >= min_values))
    dev = vals.join(m, "config_id").withColumn("_d", F.abs(F.col("records_read") - F.col("m")))
    mad = dev.groupBy("config_id").agg(lower_median("_d").alias("mad"))
    return m.join(mad, "config_id").select("config_id", F.col("m").cast("bigint"), F.col("mad").cast("bigint"))


def volume_anomalies(facts: DataFrame, fit: DataFrame, threshold: float = 5.0) -> DataFrame:
    f = facts.join(fit, "config_id")
    score = F.when(F.col("mad") != 0, F.abs(F.col("records") - F.col("m")) / F.col("mad"))
    return f.select("file_path", "config_id", "records", "m", "mad", score.cast("double").alias("score"),
                    F.coalesce(score > threshold, F.lit(False)).alias("anomaly"))


def arrival_forecast(files: DataFrame) -> DataFrame:
    """Per feed: the last arrival, the median gap between arrivals and the
    median file size, giving when the next file is expected and how big."""
    w = Window.partitionBy("config_id").orderBy("modified_at", "file_path")
    gaps = files.withColumn("_gap", F.unix_micros("modified_at") - F.lag(F.unix_micros("modified_at")).over(w))
    return gaps.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max("modified_at").alias("last_arrival"),
        lower_median("_gap").alias("_median_gap"),
        lower_median("size_bytes").alias("median_bytes"),
    ).select("config_id", "n_files", "last_arrival",
             (F.col("_median_gap") / 3.6e9).alias("median_gap_hours"),
             F.timestamp_micros((F.unix_micros("last_arrival") + F.col("_median_gap")).cast("bigint"))
             .alias("next_expected"),
             F.col("median_bytes").cast("bigint"))


def failure_rates(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feed: file-level attempts and failures, with a smoothed failure
    probability (Laplace: (failed + 1) / (attempts + 2))."""
    rows = mark_file_level(audit.select(*AUDIT_COLUMNS).distinct(), registry).where(
        F.col("file_level") & F.col("status").isin("SUCCESS", "FAILED"))
    return rows.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failed")
    ).withColumn("p_feed", (F.col("failed") + 1) / (F.col("attempts") + 2))


def near_duplicates(records: DataFrame) -> DataFrame:
    """Records of one feed sharing their first field (the record key) across
    two or more files with differing content: resends with edits."""
    keyed = records.select("config_id", "file_path", F.col("_f")[0].alias("record_key"),
                           F.xxhash64("text").alias("_h"))
    return (keyed.groupBy("config_id", "record_key").agg(
        F.countDistinct("file_path").alias("n_files"), F.countDistinct("_h").alias("n_variants"),
        F.min("file_path").alias("first_path"))
        .where((F.col("n_files") >= 2) & (F.col("n_variants") >= 2)))


# Column types a target may hold, narrow to wide; a file's column fits when
# its inferred type is the target's or narrower in this chain.
NUMERIC_CHAIN = ["INT", "BIGINT", "DOUBLE"]


def type_fits(file_type: F.Column, target_type: F.Column) -> F.Column:
    def rank(c):
        return F.array_position(F.array(*[F.lit(x) for x in NUMERIC_CHAIN]), c)

    return ((target_type == "STRING") | (file_type == target_type)
            | ((rank(file_type) > 0) & (rank(target_type) > 0) & (rank(file_type) <= rank(target_type))))
