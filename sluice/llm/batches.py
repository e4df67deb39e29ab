"""Arrow batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_columns(df: DataFrame, columns: list[str], schema: str,
                make: Callable[[], Callable[..., Iterable]]) -> DataFrame:
    """Run a column-wise function over Arrow batches of the named columns.

    ``make`` is called once per task and returns the function; it gets one
    list of values per column and returns one sequence per output field.
    Only the named columns are read, so other columns never matter.
    """
    picked = df.select(*[F.col(f"`{c}`") for c in columns])
    spark = df.sparkSession
    out_schema = spark.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        arrow = to_arrow(out_schema)
        for batch in batches:
            results = function(*[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [r if isinstance(r, pa.Array) else pa.array(r, type=t) for r, t in zip(results, arrow.types)],
                schema=arrow)

    return picked.mapInArrow(run, out_schema)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that little is held as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def to_arrow(schema: StructType) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def column_text(name: str = "text"):
    """A text column with NULL read as the empty string."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
