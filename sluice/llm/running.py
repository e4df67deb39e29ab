"""Running sums over ordered rows and over linked lists, shared out among all tasks.

No group is ever handed to one task: rows are dealt by ranges of the whole order, each
task sums its own range, and one small row for each task carries sums over the borders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from sluice.llm.batches import to_arrow
from sluice.session import fresh_folder

# Arcs of a list that a task links in memory at a time.
LINKED_TOGETHER = 200_000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the shared work folder and read again."""
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _numbers(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """The named long columns as the rows of an array."""
    return np.stack([batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names]).astype(np.int64)


def running_sums(rows: DataFrame, group: list[str], order: list, summed: list[str]) -> DataFrame:
    """Adds to each row, for every summed column ``c``, the sum over the rows of its
    group that stand before it (``before_c``) and that sum with its own value
    (``upto_c``). Sums wrap around at 64 bits, so they may also add up hashes.

    ``group`` names long columns without NULLs, or none for one order over all rows.
    Rows that are equal in ``order`` follow each other as they are read.
    """
    keys = [*group, *order, "_tie"]
    ordered = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    added = [f"{part}_{c}" for c in summed for part in ("before", "upto")]
    result = StructType([f for f in rows.schema.fields])
    for name in added:
        result = result.add(name, LongType())
    marked = StructType(list(result.fields)).add("_task", IntegerType()).add("_place", LongType()).add("_open", BooleanType())

    def accumulate(batches):
        from pyspark import TaskContext

        task, place, groups, last, carried = TaskContext.get().partitionId(), 0, 0, None, np.zeros((len(summed), 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = _numbers(batch, group) if group else np.zeros((1, n), np.int64)
            new = np.ones(n, dtype=bool)
            new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            new[0] = last is None or (keys[:, 0] != last).any()
            values = _numbers(batch, summed)
            upto = np.cumsum(values, axis=1)
            begin = np.maximum.accumulate(np.where(new, np.arange(n), -1))
            upto -= np.where(begin >= 0, (upto - values)[:, begin], -carried)
            number = groups + np.cumsum(new)
            sums = [pa.array(x) for pair in zip(upto - values, upto) for x in pair]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *sums, pa.array(np.full(n, task, np.int32)), pa.array(np.arange(place, place + n)),
                 pa.array(number == 1)], schema=to_arrow(marked))
            last, carried, groups, place = keys[:, -1], upto[:, -1:], number[-1], place + n

    parts = stored(ordered.mapInArrow(accumulate, marked), "running-sums")
    ends = F.struct(*group, *[f"upto_{c}" for c in summed])
    edges = parts.groupBy("_task").agg(F.min_by(ends, "_place").alias("first"), F.max_by(ends, "_place").alias("last"),
                                       F.bool_and("_open").alias("one_group")).orderBy("_task").collect()
    # What the tasks before it add to the first group of each task.
    carries, before, total = {}, None, np.zeros(len(summed), np.int64)
    for edge in edges:
        same = before is not None and list(edge["first"][:len(group)]) == before
        carries[edge["_task"]] = carry = total if same else np.zeros(len(summed), np.int64)
        total = np.array(edge["last"][len(group):], np.int64) + (carry if edge["one_group"] else 0)
        before = list(edge["last"][:len(group)])

    def carry_over(batches):
        width = len(added)
        for batch in batches:
            if not batch.num_rows:
                continue
            task, _, is_open = batch.columns[-3:]
            tasks, at = np.unique(task.to_numpy(), return_inverse=True)
            extra = np.stack([carries[t] for t in tasks.tolist()], axis=1)[:, at] * is_open.to_numpy(zero_copy_only=False)
            sums = _numbers(batch, added) + np.repeat(extra, 2, axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3 - width], *map(pa.array, sums)], schema=to_arrow(result))

    return parts.mapInArrow(carry_over, result)


def list_sums(arcs: DataFrame, summed: list[str]) -> DataFrame:
    """For each element of a linked list, the sums from it to the end of the list.

    ``arcs`` has long columns: ``arc``, ``next`` (the arc that follows; -1 at the end)
    and the summed ones. Each task first links the arcs that it holds, so that only
    chains are left, as few as arc numbers follow the list. Chains are then ranked by
    pointer jumping: every round joins each chain with the one it points to.
    """
    schema = StructType()
    for name in ("arc", "out", *summed):
        schema = schema.add(name, LongType())
    schema = schema.add("head", BooleanType())

    def link(batches):
        def linked(table):
            arc, following, *values = (table[c].to_numpy() for c in ("arc", "next", *summed))
            index = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
            inside = arc[index] == following
            head = np.ones(len(arc), dtype=bool)
            head[index[inside]] = False
            at, values = np.where(inside, index, np.arange(len(arc))), np.stack(values)
            sums = np.where(inside, values, 0)
            while (at[at] != at).any():
                sums, at = sums + sums[:, at], at[at]
            return pa.RecordBatch.from_arrays(
                [pa.array(arc), pa.array(following[at]), *map(pa.array, sums + values[:, at]), pa.array(head)],
                schema=to_arrow(schema))

        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + batch.num_rows
            if size >= LINKED_TOGETHER:
                yield linked(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield linked(pa.Table.from_batches(held))

    ordered = arcs.select("arc", "next", *summed).repartitionByRange("arc").sortWithinPartitions("arc")
    chains = stored(ordered.mapInArrow(link, schema), "chains")
    heads = stored(chains.where("head").select("arc", "out", *summed), "chain-heads")
    while not heads.where("out >= 0").isEmpty():
        onward = heads.select(F.col("arc").alias("out"), F.col("out").alias("far"), *[F.col(c).alias(f"far_{c}") for c in summed])
        heads = stored(heads.join(onward, "out", "left").select(
            "arc", F.coalesce("far", F.lit(-1).cast("long")).alias("out"),
            *[(F.col(c) + F.coalesce(f"far_{c}", F.lit(0))).alias(c) for c in summed]), "chain-heads")
    rest = heads.select(F.col("arc").alias("out"), *[F.col(c).alias(f"rest_{c}") for c in summed])
    return chains.join(rest, "out", "left").select(
        "arc", *[(F.col(c) + F.coalesce(f"rest_{c}", F.lit(0))).alias(c) for c in summed])
