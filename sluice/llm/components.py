"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import fresh_folder

# Tables of a round are written with about this many rows a file.
FILE_ROWS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is
    the smallest node that can be reached.

    Every round takes the smallest label among the neighbours and then jumps to
    that label's own label, so long chains shrink by half each round. The tables
    of a round are written to the shared work folder, which cuts lineage and lets
    Spark choose joins by their measured sizes.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame, files: int | None = None) -> DataFrame:
        path = fresh_folder(spark, "components")
        (frame.coalesce(files) if files else frame).write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    files = edges.count() // FILE_ROWS + 1
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.min(F.least("a", "b")).alias("component")), files)
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.least("component", "near").alias("low"), F.col("component").alias("before")))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("jumped"))
        moved = stored(lower.join(jump, "low").select("node", F.least("low", "jumped").alias("component"), "before"), files)
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
