"""Pick up newly landed files of one CSV feed as a stream of listing events.

The stream carries listing rows (a file may be listed many times). A
streaming de-duplication on ``file_path`` keeps the set of paths already
seen in the checkpointed state store, so every path is processed once even
across restarts. Each micro-batch then runs the batch loader's own steps for
its new paths: skip decision, record counting, verdict, header binding,
lineage, and writes of target rows, audit rows and results, each keyed by
batch id so a replayed batch overwrites rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import content as ct
from ..operators import landing as land
from ..operators import loading as ld
from ..schemas import LINEAGE_COLUMNS
from ..sources.tables import LoaderTables
from .changelog import run_until_drained


def stream_landing_pickup(spark: SparkSession, t: LoaderTables, listing_stream: DataFrame,
                          config_id: int, run_id: str, now, checkpoint: str, out: str) -> DataFrame:
    """Load each new path of feed ``config_id`` from ``listing_stream``.

    ``listing_stream`` rows: file_path, dir_path, file_name, size_bytes,
    modified_at, config_id. Writes ``out``/target (rows with lineage),
    ``out``/audit and ``out``/loaded; returns the loaded files with their
    record counts.
    """
    feed = t.registry.where(F.col("config_id") == F.lit(config_id))
    new_paths = listing_stream.where(F.col("config_id") == F.lit(config_id)).dropDuplicates(["file_path"])

    def process(batch: DataFrame, batch_id: int) -> None:
        files = ct.with_feed(land.skip_processed(batch, t.audit), feed)
        facts = ct.file_facts(files.where(F.col("action") == "LOAD"), t.lines, t.parquet_rows)
        verdicts = ld.file_verdicts(facts).cache()
        good = verdicts.where(~F.col("failed"))
        columns = [r["column_name"] for r in ct.csv_columns(good, t.lines).orderBy("_first").collect()]
        rows = ld.with_lineage(ct.csv_rows(good, t.lines), run_id, now)
        payload = [ct.csv_value(c).alias(c) for c in columns if c not in LINEAGE_COLUMNS]
        rows.select(*payload, *LINEAGE_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/target/batch_id={batch_id}")
        audit = verdicts.select(
            "config_id", "file_path", F.when(F.col("failed"), "FAILED").otherwise("SUCCESS").alias("status"),
            F.col("records").alias("records_read"),
            F.when(F.col("failed"), 0).otherwise(F.col("records")).alias("records_written"),
            "reason").unionByName(
            files.where(F.col("action") == "SKIP").select(
                "config_id", "file_path", F.lit("SKIPPED").alias("status"),
                F.lit(0).cast("bigint").alias("records_read"), F.lit(0).cast("bigint").alias("records_written"),
                F.lit("ALREADY_LOADED").alias("reason")))
        audit.write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")
        good.select(F.col("file_path").alias("source_file_path"), F.col("records").alias("records_loaded")) \
            .write.mode("overwrite").parquet(f"{out}/loaded/batch_id={batch_id}")
        verdicts.unpersist()

    run_until_drained(new_paths.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
    return spark.read.schema("source_file_path STRING, records_loaded BIGINT, batch_id INT") \
        .parquet(f"{out}/loaded").select("source_file_path", "records_loaded")

