"""The prefix trie of conversations: which openings are shared, and what that saves.

Every distinct sequence of first turns is a node. An Euler tour enters and leaves each
node once; ranking the tour as a linked list gives running sums at every arc, and the
difference between a node's two arcs is the sum over its subtree. So neither a deep
conversation nor an opening that a third of all conversations share is ever walked
through, or held, by one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import column_text
from sluice.llm.running import list_sums, running_sums, stored

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def opening_keys(turns: DataFrame) -> DataFrame:
    """A row for each turn: conv_id, depth, n_chars, the 128-bit key of the turns up to
    it (``upto_a``, ``upto_b``) and that of the turns before it (``before_a``,
    ``before_b``). The empty opening has the key (0, 0)."""
    role, text = column_text("role"), column_text("text")
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"),
        F.length(text).cast("long").alias("n_chars"), F.lit(1).cast("long").alias("one"))
    placed = running_sums(hashed, ["conv_id"], [F.asc_nulls_first("turn"), "x", "y"], ["one"])
    depth = F.col("upto_one")
    salted = placed.select("conv_id", depth.alias("depth"), "n_chars", F.xxhash64("x", "y", depth).alias("a"),
                           F.xxhash64("y", depth, "x").alias("b"))
    return running_sums(salted, ["conv_id"], ["depth"], ["a", "b"]).drop("a", "b")


def id_digests(members: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) for each group (a, b) of conv_ids: the SHA-256 of its decimal
    ids in ascending order, joined by commas. Tasks first write out ranges of ids; what
    is hashed in one go is then a stream of a few long strings."""
    def write_out(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (c.to_numpy() for c in batch.columns)
            begins = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
            listed = [",".join(map(str, part.tolist())) for part in np.split(ids, begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[begins]), pa.array(b[begins]), pa.array(ids[begins]), pa.array(listed)],
                                             names=["a", "b", "first", "ids"])

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done], schema=schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), (*key, state.hexdigest())))], schema=schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    order = ["a", "b", "conv_id"]
    parts = (members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(write_out, "a long, b long, first long, ids string"))
    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id,
    turn, role, text), the empty one at the root included.

    conv_id: the smallest conversation that begins with it; depth: its number of turns;
    parent_conv_id: conv_id of the opening without its last turn (root: NULL); n_convs:
    conversations that begin with it; n_children: openings one turn longer; n_leaves:
    openings in its subtree that nothing continues; saved_tokens: characters that need
    not be stored or computed again, because conversations of the subtree share them;
    ends_sha256: digest of the conversations that end there.

    Turns follow their number, NULL first; equal numbers follow a hash of their content,
    and repeated rows count as turns of their own. NULL roles and texts are empty. Rows
    without conv_id are left out. ``conversations`` (conv_id) may add some without any
    turns. Without any conversation the result is empty.
    """
    keyed = stored(opening_keys(turns), "openings")
    ends = keyed.groupBy("conv_id").agg(F.max_by(F.struct("upto_a", "upto_b"), "depth").alias("key")).select(
        "conv_id", F.col("key.upto_a").alias("a"), F.col("key.upto_b").alias("b"))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        nowhere = F.lit(0).cast("long")
        ends = every.join(ends, "conv_id", "full_outer").select(
            "conv_id", F.coalesce("a", nowhere).alias("a"), F.coalesce("b", nowhere).alias("b"))
    ends = stored(ends, "conversation-ends")

    found = keyed.groupBy(F.col("upto_a").alias("a"), F.col("upto_b").alias("b")).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("n_chars").alias("n_chars"), F.max("before_a").alias("parent_a"), F.max("before_b").alias("parent_b"))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("n_chars"),
        F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"))
    # Nodes are numbered along the conversations, so that most arcs of the tour lead to a near number.
    numbered = running_sums(found.unionByName(root).withColumn("one", F.lit(1).cast("long")), [], ["conv_id", "depth"], ["one"])
    nodes = stored(numbered.withColumnRenamed("before_one", "node").drop("one", "upto_one"), "trie-nodes")

    # Each parent stands before its children; running sums hand its numbers on to them.
    parents = nodes.select("a", "b", F.lit(0).alias("kind"), "conv_id", "node", F.col("conv_id").alias("parent_conv_id"),
                           F.col("node").alias("parent"), zero.alias("child"))
    children = nodes.where("depth > 0").select(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), F.lit(1).alias("kind"), "conv_id", "node",
        zero.alias("parent_conv_id"), zero.alias("parent"), F.lit(1).cast("long").alias("child"))
    family = running_sums(parents.unionByName(children), ["a", "b"], ["kind", "conv_id"], ["parent_conv_id", "parent", "child"])
    children = stored(family.where("kind = 1").select(
        "a", "b", "node", F.col("before_parent_conv_id").alias("parent_conv_id"), F.col("before_parent").alias("parent"),
        F.col("before_child").alias("place")), "trie-children")

    counts = children.groupBy("a", "b").agg(F.count("*").alias("n_children"), F.min("node").alias("first_child"))
    nodes = stored(nodes.join(counts, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")
    # The tour enters a node by its even arc and leaves it by its odd one.
    enter = nodes.select(
        (F.col("node") * 2).alias("arc"), F.coalesce(F.col("first_child") * 2, F.col("node") * 2 + 1).alias("next"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    sibling = children.select("a", "b", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    leave = children.join(sibling, ["a", "b", "place"], "left").select(
        (F.col("node") * 2 + 1).alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
        zero.alias("leaves"), zero.alias("saved"))
    last = nodes.where("depth = 0").select((F.col("node") * 2 + 1).alias("arc"), F.lit(-1).cast("long").alias("next"),
                                           zero.alias("leaves"), zero.alias("saved"))
    sums = list_sums(enter.unionByName(leave).unionByName(last), ["leaves", "saved"])
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    return (nodes.join(subtrees, "node").join(children.select("node", "parent_conv_id"), "node", "left")
            .join(id_digests(ends), ["a", "b"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).select(*NODE_COLUMNS))
