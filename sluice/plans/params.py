"""Default parameters of the reports, derived from the tables themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..sources.tables import LoaderTables


def listing_time(t: LoaderTables):
    """When the landing area was listed: the latest ``listed_at``."""
    return t.dirs.agg(F.max("listed_at")).first()[0]


def latest_run_id(t: LoaderTables):
    """The run whose audit rows were processed last (ties: greatest id)."""
    row = (t.audit.groupBy("run_id").agg(F.max("processed_timestamp").alias("p"))
           .orderBy(F.col("p").desc(), F.col("run_id").desc()).first())
    return row[0] if row else None


def last_delivery_id(t: LoaderTables):
    """The most recently delivered config delivery (ties: greatest id)."""
    row = (t.deliveries.select("delivery_id", "delivered_at").distinct()
           .orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc()).first())
    return row[0] if row else None
