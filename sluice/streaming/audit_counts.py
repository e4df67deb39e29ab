"""Running hourly counts of load outcomes as audit rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .changelog import batch_writer, latest_by_key, run_until_drained


def hourly_outcome_counts(audit_stream: DataFrame) -> DataFrame:
    """One-hour tumbling windows of start time (aligned to UTC hours) by
    status. No watermark: a late row updates its window instead of being
    dropped, so the state holds one small row per hour and status."""
    rows = audit_stream.where(F.col("start_timestamp").isNotNull())
    return (rows.groupBy(F.window("start_timestamp", "1 hour").alias("w"), "status")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "status", "n_rows"))


def stream_audit_window_counts(spark: SparkSession, audit_stream: DataFrame, checkpoint: str,
                               sink: str) -> DataFrame:
    """Drain ``audit_stream`` into a changelog of updated window counts and
    return the final counts. Restarting from ``checkpoint`` counts no row
    twice: the state store and the batch-keyed sink are both replay-safe."""
    counts = hourly_outcome_counts(audit_stream)
    run_until_drained(counts.writeStream.outputMode("update")
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(batch_writer(sink)))
    return latest_by_key(spark, sink, ["window_start", "status"]).select(
        "window_start", "window_end", "status", "n_rows")
