"""Streaming sinks that survive restarts: an append-only changelog per batch.

Each micro-batch writes the rows it changed to ``<sink>/batch_id=<n>``,
overwriting that folder only, so a batch replayed after a failure rewrites
the same output instead of duplicating it. The current state of a key is its
row from the greatest batch id; reading it is a plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(sink: str):
    """A foreachBatch function writing each batch idempotently under ``sink``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_by_key(spark: SparkSession, sink: str, keys: list[str], schema=None) -> DataFrame:
    """The latest version of every key in a changelog sink."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(sink)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*value_cols), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_until_drained(query_builder) -> None:
    """Start a streaming query with an available-now trigger and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
