"""Exact deduplication against an index of texts seen before.

Historical texts are kept as SHA-256 digests in shards. In each shard a minimal
perfect hash gives every known digest its own slot, which holds the full digest
and the id of the document that stays. A look-up compares the full digest, so
a text is a repeat only if it is really known; unknown texts form groups of
their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import column_text
from sluice.llm.shingles import mix
from sluice.session import fresh_folder

# A shard holds about this many distinct texts; one shard fits in one task.
SHARD_TEXTS = 200_000
LEAST_SHARDS = 256
INDEX_SCHEMA = ("shard long, level_sizes array<long>, bits binary, digests binary, winners array<long>, "
                "counts array<long>")
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"
DIGEST_SCHEMA = "doc_id long, text_key long, digest binary"


def text_key() -> Column:
    """A short key that tells the rows of one doc_id apart by their text."""
    return F.xxhash64(column_text())


def digest_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and SHA-256 of the text with A-Z lower-cased; a NULL
    text counts as empty."""
    def run(batches):
        for batch in batches:
            # Lower-casing bytes changes A-Z only.
            digests = [hashlib.sha256(t.lower()).digest() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(digests, pa.binary())],
                                             names=["doc_id", "text_key", "digest"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                        column_text().cast("binary").alias("text"))
    return texts.mapInArrow(run, DIGEST_SCHEMA)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls on one level."""
    return (mix(words[:, 0] + mix(words[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def _as_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, dtype=np.uint64).reshape(-1, 4)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, level bits and each digest's slot, for distinct digests.

    On each level the digests that fall alone on a place set its bit and leave;
    the rest go on to the next level. A slot is the rank of the bit.
    """
    sizes, levels = [], []
    left = np.arange(len(words))
    while len(left):
        size = max(64, len(left) * 3 // 2)
        place = _places(words[left], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[place]]
    bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
    return sizes, bits, find_slots(words, sizes, bits)


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where no level knows it."""
    ranks = np.cumsum(bits) - 1
    slots, left, offset = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        place = _places(words[left], level, size) + offset
        hit = bits[place]
        slots[left[hit]] = ranks[place[hit]]
        left, offset = left[~hit], offset + size
    return slots


def group_digests(rows: DataFrame) -> DataFrame:
    """Distinct digests with the largest doc_id and the number of rows."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index rows, one for each shard, over distinct digests. They can be
    stored and used for later batches."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        digests = b"".join(table["digest"].to_pylist())
        sizes, bits, slots = perfect_hash(_as_words(digests))
        order = np.argsort(slots)
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int64()), "level_sizes": pa.array([sizes], pa.list_(pa.int64())),
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
            "digests": pa.array([_as_words(digests)[order].tobytes()], pa.binary()),
            "winners": pa.array([table["keep_id"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
            "counts": pa.array([table["group_size"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64()))})

    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def merge_with_index(index: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """Groups of the history and a new batch together: digest, keep_id,
    group_size. A known text keeps the historical winner."""
    def merge(known: pa.Table, new: pa.Table) -> pa.Table:
        new = new.select(["digest", "keep_id", "group_size"])
        if not known.num_rows:
            return new
        entry = known.to_pylist()[0]
        sizes = entry["level_sizes"]
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=sum(sizes)).astype(bool)
        slot_words, counts = _as_words(entry["digests"]), np.array(entry["counts"], dtype=np.int64)
        member = np.zeros(new.num_rows, dtype=bool)
        if new.num_rows:
            words = _as_words(b"".join(new["digest"].to_pylist()))
            slots = find_slots(words, sizes, bits)
            member = (slots >= 0) & (slot_words[slots] == words).all(axis=1)
            counts[slots[member]] += new["group_size"].to_numpy()[member]
        old = pa.table({"digest": pa.array([w.tobytes() for w in slot_words], pa.binary()),
                        "keep_id": pa.array(entry["winners"], pa.int64()), "group_size": pa.array(counts)})
        return pa.concat_tables([old, new.filter(pa.array(~member)).cast(old.schema)])

    return (index.groupBy("shard").cogroup(groups.withColumn("shard", _shard(shards)).groupBy("shard"))
            .applyInArrow(merge, GROUP_SCHEMA))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, digest, keep_id, group_size.

    The upper half of the ids is indexed as history, and the rest is looked up
    in it, so the largest doc_id of equal texts stays. NULL texts equal empty
    ones. A NULL doc_id loses to any other. Repeated rows count in the size of
    their group; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "text-digests")
    digest_texts(docs).write.parquet(path)
    rows = spark.read.schema(DIGEST_SCHEMA).parquet(path)
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    shards = max(LEAST_SHARDS, -(-n // SHARD_TEXTS))
    recent = F.coalesce(F.col("doc_id") >= F.lit((low + high) // 2 if n and low is not None else 0), F.lit(False))
    index = build_index(group_digests(rows.where(recent)), shards)
    groups = merge_with_index(index, group_digests(rows.where(~recent)), shards)
    return rows.join(groups, "digest").select("doc_id", "text_key", "digest", "keep_id", "group_size")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of equal texts stays, for every document."""
    found = find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text_key) is in ``chosen``, once each.

    ``chosen`` has one row for each pair to keep and ``repeats``, the number of
    rows that share the pair; of those, one stays.
    """
    def matching(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("doc_id").alias("_chosen_id"), F.col("text_key").alias("_chosen_key"))
        return docs.join(pairs, (text_key() == F.col("_chosen_key"))
                         & F.col("doc_id").eqNullSafe(F.col("_chosen_id")), "left_semi")

    repeated = chosen.where("repeats > 1")
    if repeated.isEmpty():
        return matching(chosen)
    once = matching(repeated).dropDuplicates(["doc_id", "text"])
    return matching(chosen.where("repeats = 1")).unionByName(once)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept. Of rows that also
    share the winning doc_id, one stays."""
    winners = (find_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("digest").agg(F.first("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"),
                                      F.count("*").alias("repeats")))
    return keep_rows(docs, winners.select("doc_id", "text_key", "repeats"))
