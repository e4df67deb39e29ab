"""sluice: a table-driven file loader built on Apache Spark.

A registry of feeds says where each feed's CSV, JSON or Parquet files land,
how to parse them and which table they belong in. The loader lists the landing
area, pairs files with feeds, decides per file whether to load, skip or fail
it, writes targets with lineage columns, records every outcome in an audit
log and archives or quarantines the files. Feeds, files, lines and outcomes
are all DataFrames, so every step is a Spark job that scales with the data.
"""

__all__ = ["session", "schemas"]
