"""Drop meter readings resent within or across files as the files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .changelog import batch_writer, latest_by_key, run_until_drained


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Per (meter_id, read_at): the reading from the earliest-arriving file
    (arrival = file ``modified_at``, unknown last, then path) and the number
    of copies. The ordering key travels with each row, so the result does
    not depend on how rows are split into micro-batches."""
    rows = readings.where(F.col("meter_id").isNotNull() & F.col("read_at").isNotNull())
    # Within the earliest file, the smallest kwh (NULL last) is kept, so the
    # result is the same however often the stream is replayed.
    arrival = F.struct(F.col("arrived_at").isNull().alias("late"), F.col("arrived_at").alias("t"),
                       F.col("file_path").alias("p"), F.col("kwh").isNull().alias("kn"),
                       F.col("kwh").alias("k"))
    return rows.groupBy("meter_id", "read_at").agg(
        F.min(arrival).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"))


def stream_meter_dedupe(spark: SparkSession, readings_stream: DataFrame, checkpoint: str,
                        sink: str) -> DataFrame:
    """Drain a stream of readings (with ``arrived_at`` per row) and return
    one row per distinct meter and time."""
    agg = first_arrivals(readings_stream).select(
        "meter_id", "read_at", F.col("_first.k").alias("kwh"),
        F.col("_first.p").alias("file_path"), "n_copies")
    run_until_drained(agg.writeStream.outputMode("update")
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(batch_writer(sink)))
    return latest_by_key(spark, sink, ["meter_id", "read_at"]).select(
        "meter_id", "read_at", "kwh", "file_path", "n_copies")
