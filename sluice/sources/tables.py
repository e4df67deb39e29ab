"""The loader's world as tables: registry, deliveries, listing, content, history.

``LoaderTables`` bundles the DataFrames every operator works on. They can come
from stored tables (``read_tables``) or be built live from storage
(``sluice.sources.landing_area``): the listing and the line content have the same
schema either way, so planning code never cares where they came from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ingestion_config", "config_deliveries", "landing_dirs", "landing_entries",
    "landed_lines", "meter_readings", "audit_history", "target_file_rows",
)


@dataclass(frozen=True)
class LoaderTables:
    """DataFrames describing the registry, the landing area and the history.

    registry: feed definitions (``ingestion_config``).
    deliveries: config CSV files as delivered, one row per physical line.
    dirs: directories the listing could see and whether they were reachable.
    entries: the directory listing, one row per entry one level down.
    lines: raw content of text files, one row per physical line.
    parquet_rows: rows of landed Parquet files, keyed by ``file_path``.
    audit: the audit log of earlier runs.
    target_rows: grouped lineage of target tables, per file and run.
    parquet_in: reads the Parquet rows of given directories with all columns,
        where ``parquet_rows`` holds file paths only because feeds differ in
        their columns.
    lines_in: reads the text lines of given directories alone.
    unaudited: like ``target_rows``, for runs that stopped before their audit.
    """

    registry: DataFrame
    deliveries: DataFrame
    dirs: DataFrame
    entries: DataFrame
    lines: DataFrame
    parquet_rows: DataFrame
    audit: DataFrame
    target_rows: DataFrame
    parquet_in: Callable[[list[str]], DataFrame] | None = None
    lines_in: Callable[[list[str]], DataFrame] | None = None
    unaudited: DataFrame | None = None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> LoaderTables:
    """Read the loader's tables stored as Parquet under ``folder``."""
    t = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    return LoaderTables(
        registry=t["ingestion_config"],
        deliveries=t["config_deliveries"],
        dirs=t["landing_dirs"],
        entries=t["landing_entries"],
        lines=t["landed_lines"],
        parquet_rows=t["meter_readings"],
        audit=t["audit_history"],
        target_rows=t["target_file_rows"],
    )
