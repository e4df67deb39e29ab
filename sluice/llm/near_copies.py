"""Join documents whose word shingles overlap by a Jaccard share of 0.8.

Two sets that are that similar share at least one of their rarest shingles, so
each document lists only that fifth of its set. Documents that list the same
shingle meet in tiles of similar size. In a tile, hashed bitmap signatures bound
the overlap of a pair from above; only pairs that pass are compared exactly, as
sorted arrays. Large groups of near copies are first joined through a few hubs
each. Then, in turns, every set is compared with its nearest partners outside its
own group and the groups that link are merged, until no partner is left to try.
So the pairs grow with the number of sets, not with the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.batches import column_text
from sluice.llm.components import connected_components
from sluice.llm.exact_copies import keep_rows, text_key
from sluice.llm.shingles import WordHasher, joined_documents, mix, window_hashes
from sluice.session import fresh_folder

WORDS = 5
# Linked documents share 80 of 100 shingles of their union, or more.
PART, WHOLE = 80, 100
SIGNATURE_BITS = 512
# Counters that tell common shingles from rare ones, over all documents.
COUNTERS = 1 << 18
HUBS = 3
# Partners that a set tries in the first turn, and how much more in each further
# one. Sets with partners left always get another turn.
PARTNERS, MORE = 4, 16
SET_SCHEMA = ("doc_id long, text_key long, n_shingles long, set_key long, signature binary, wide_signature binary, "
              "counters binary")
PAIR_SCHEMA = "a long, b long, distance long"
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("distance", pa.int64())])
MEMBER_SCHEMA = "set_key long, members binary"


def shingle_sets(texts: list[str], hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, words, begins in joined_documents(texts, hasher):
        windows = window_hashes(words, tuple(range(WORDS)))
        for start, end in zip(begins, begins[1:] - 1):
            if end - start >= WORDS:
                found = np.sort(windows[start:end - WORDS + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif end > start:
                yield window_hashes(words[start:end], tuple(range(end - start)))
            else:
                yield np.zeros(0, dtype=np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set."""
    total = np.array([mix(shingles).sum(), len(shingles)], dtype=np.uint64)
    return int(mix(total[:1] + mix(total[1:] + np.uint64(1)))[0].astype(np.int64))


def signature(shingles: np.ndarray, bits: int = SIGNATURE_BITS) -> bytes:
    """One parity bit for each hashed shingle value. Signatures of two sets
    differ in no more bits than the sets have unshared members."""
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def wide_signature(shingles: np.ndarray) -> bytes:
    """A signature with a bit or more for each member, so that it also tells
    large sets apart."""
    return signature(shingles, max(SIGNATURE_BITS, 1 << (len(shingles) - 1).bit_length())) if len(shingles) else b""


def wide_distance(a: bytes, b: bytes) -> int:
    """Differing bits of two wide signatures; the wider one is folded."""
    a, b = (np.frombuffer(x, dtype=np.uint64) for x in sorted((a, b), key=len))
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def describe_sets(docs: DataFrame) -> DataFrame:
    """A row for each document, and one with shingle counters for each task."""
    def run(batches):
        hasher, counters = WordHasher(), np.zeros(COUNTERS, dtype=np.int64)
        shift = np.uint64(64 - COUNTERS.bit_length() + 1)
        names = ["doc_id", "text_key", "n_shingles", "set_key", "signature", "wide_signature", "counters"]
        kinds = [pa.int64()] * 4 + [pa.binary()] * 3
        for batch in batches:
            sizes, keys, signatures, wide, slots = [], [], [], [], []
            for shingles in shingle_sets(batch.column(2).to_pylist(), hasher):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                signatures.append(signature(shingles))
                wide.append(wide_signature(shingles))
                slots.append((shingles >> shift).astype(np.int32))
            if slots:
                counters += np.bincount(np.concatenate(slots), minlength=COUNTERS)
            columns = [batch.column(0), batch.column(1), sizes, keys, signatures, wide, [None] * len(sizes)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k)
                                              for c, k in zip(columns, kinds)], names=names)
        if counters.any():
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip([None] * 6 + [counters.tobytes()], kinds)],
                                             names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                        column_text().alias("text"))
    return texts.mapInArrow(run, SET_SCHEMA)


def common_classes(sets: DataFrame) -> np.ndarray:
    """0 for counters of rare shingles; the more common, the higher. Sums are
    taken on the executors first; each sum has the same fixed size."""
    def add(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for counters in batch.column(0).to_pylist():
                total += np.frombuffer(counters, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counters"])

    parts = sets.where("counters IS NOT NULL").select("counters").repartition(16).mapInArrow(add, "counters binary").collect()
    total = sum((np.frombuffer(r["counters"], dtype=np.int64) for r in parts), np.zeros(COUNTERS, dtype=np.int64))
    usual = total.mean()
    excess = np.maximum(total - usual - 6 * np.sqrt(usual), 0)
    return np.minimum(np.ceil(np.log2(excess + 1)), 31).astype(np.uint64)


def rarest_shingles(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """(token, set_key, size) for the rarest fifth of each distinct set."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def run(batches):
        hasher, seen = WordHasher(), set()
        shift = np.uint64(64 - COUNTERS.bit_length() + 1)
        for batch in batches:
            tokens, keys, sizes, counts = [], [], [], []
            for shingles in shingle_sets(batch.column(0).to_pylist(), hasher):
                key = set_key(shingles) if len(shingles) else None
                if key is None or key in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(key)
                n = len(shingles)
                listed = n + (-PART * n // WHOLE) + 1
                order = (shared.value[shingles >> shift] << np.uint64(58)) | (mix(shingles) >> np.uint64(6))
                tokens.append(np.partition(order, listed - 1)[:listed])
                keys.append(key)
                sizes.append(n)
                counts.append(listed)
            if tokens:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), counts)),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts))], names=["token", "set_key", "size"])

    return docs.select(column_text().alias("text")).mapInArrow(run, "token long, set_key long, size int")


def shared_tokens(listed: DataFrame) -> DataFrame:
    """The listed shingles that more than one distinct set lists."""
    def run(batches):
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([last, rows]) if last is not None else rows
            tokens, keys = (rows[c].to_numpy() for c in ("token", "set_key"))
            new = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])))
            rows, tokens = rows.filter(pa.array(new)), tokens[new]
            same = tokens[1:] == tokens[:-1]
            keep = np.concatenate(([False], same)) | np.concatenate((same, [False]))
            # The last row waits for the next batch, marked by its neighbour.
            last = rows.slice(len(rows) - 1)
            keep[-1] = False
            if len(keep) > 1 and same[-1]:
                last = rows.slice(len(rows) - 2)
                keep[-2] = len(keep) > 2 and same[-2]
                keep[-2] = False
            yield from rows.filter(pa.array(keep)).combine_chunks().to_batches()
        if last is not None and len(last) == 2:
            yield from last.combine_chunks().to_batches()

    return (listed.repartition("token").sortWithinPartitions("token", "set_key")
            .mapInArrow(run, "token long, set_key long, size int"))


def may_link(size_a, size_b, distance):
    """Whether sets of these sizes can link, given that at least ``distance``
    members are unshared. The overlap is at most (a + b - distance) / 2."""
    overlap = np.minimum((size_a + size_b - distance) // 2, np.minimum(size_a, size_b))
    return WHOLE * overlap >= PART * (size_a + size_b - overlap)


def nearest_pairs(pairs: pa.Table, limit: int) -> pa.Table:
    """The ``limit`` nearest partners b of each a; repeated pairs count once."""
    if not len(pairs):
        return pairs
    a, b, distance = (pairs[c].to_numpy() for c in ("a", "b", "distance"))
    order = np.lexsort((b, distance, a))
    a, b = a[order], b[order]
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    a, order = a[new], order[new]
    index = np.arange(len(a))
    first = np.maximum.accumulate(np.where(np.concatenate(([True], a[1:] != a[:-1])), index, 0))
    return pairs.take(pa.array(order[index - first < limit]))


def tile_pairs(rows: DataFrame, partners: int | None = None) -> DataFrame:
    """Pairs that may link, from rows (token, set_key, size, signature,
    component), with the distance of their signatures.

    Without ``partners``, each set meets only the first few of its tile, the
    hubs. Otherwise it meets all sets of other components, sorted by size so that
    only sets of similar size are compared, and lists so many nearest ones.
    """
    through_hubs = partners is None

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            fresh = 0
            if held is not None:
                fresh, rows = len(held), pa.concat_tables([held, rows])
            tile, keys, sizes, owners = (rows[c].to_numpy() for c in ("tile", "set_key", "size", "component"))
            sizes = sizes.astype(np.int64)
            bits = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint64).reshape(len(rows), -1)

            def passing(i, j):
                distance = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
                good = may_link(sizes[i], sizes[j], distance) & (owners[i] != owners[j])
                i, j, distance = i[good], j[good], distance[good]
                return pa.RecordBatch.from_arrays([pa.array(keys[i]), pa.array(keys[j]), pa.array(distance)],
                                                  names=["a", "b", "distance"])

            index = np.arange(len(rows))
            first = np.maximum.accumulate(np.where(np.concatenate(([True], tile[1:] != tile[:-1])), index, 0))
            if through_hubs:
                for k in range(HUBS):
                    own = index[fresh:][index[fresh:] > first[fresh:] + k]
                    yield passing(own, first[own] + k)
                held = rows.slice(first[-1], min(HUBS, len(rows) - first[-1]))
            else:
                # Rows of one component stand in runs; a row skips the runs of its own.
                runs = np.where(np.concatenate(([True], owners[1:] != owners[:-1])), index, 0)
                before = np.maximum.accumulate(runs) - 1
                own = index[fresh:]
                other = own - 1
                listed = pa.Table.from_batches([], PAIRS)
                while len(own):
                    inside = other >= first[own]
                    own, other = own[inside], other[inside]
                    other = np.where(owners[other] == owners[own], before[other], other)
                    near = (other >= first[own]) & (WHOLE * sizes[other] >= PART * sizes[own])
                    own, other = own[near], other[near]
                    for start in range(0, len(own), 100_000):
                        listed = pa.concat_tables([listed, pa.Table.from_batches([
                            passing(own[start:start + 100_000], other[start:start + 100_000])])])
                        if len(listed) > 1_000_000:
                            listed = nearest_pairs(listed, partners)
                    other = other - 1
                yield from nearest_pairs(listed, partners).combine_chunks().to_batches()
                similar = (index >= first[-1]) & (WHOLE * sizes >= PART * sizes[-1])
                held = rows.filter(pa.array(similar))

    # Bands of sizes keep the sets of a tile comparable with its hubs.
    band = F.floor(F.log(F.col("size").cast("double")) / float(np.log(WHOLE / PART))) if through_hubs else F.lit(0)
    rows = rows.withColumn("tile", F.xxhash64("token", band.cast("long")))
    order = ["tile", "set_key"] if through_hubs else ["tile", "size", "component"]
    return (rows.select("tile", "set_key", "size", "signature", "component").repartition("tile")
            .sortWithinPartitions(*order).mapInArrow(run, PAIR_SCHEMA))


def within_bound(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that may link by their wide signatures."""
    def run(batches):
        for batch in batches:
            a, b, size_a, size_b, wide_a, wide_b = (c.to_pylist() for c in batch.columns)
            distance = np.array([wide_distance(x, y) for x, y in zip(wide_a, wide_b)], dtype=np.int64)
            good = may_link(np.array(size_a, dtype=np.int64), np.array(size_b, dtype=np.int64), distance)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    known = sets.groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("wide_signature").alias("wide"))
    left, right = (known.select(F.col("set_key").alias(x), F.col("size").alias(f"size_{x}"), F.col("wide").alias(f"wide_{x}"))
                   for x in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", "wide_a", "wide_b")
            .mapInArrow(run, "a long, b long"))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written to the shared work folder and read back."""
    spark = frame.sparkSession
    path = fresh_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def set_members(docs: DataFrame, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """(set_key, members) for the given keys: the sorted shingles of each set."""
    # One document stands for all that have the same set.
    wanted = stored(sets.join(keys, "set_key").groupBy("set_key").agg(F.min(F.struct("text_key", "doc_id")).alias("one"))
                    .select(F.col("one.text_key").alias("wanted_key"), F.col("one.doc_id").alias("wanted_id")), "wanted-texts")

    def members(batches):
        hasher = WordHasher()
        for batch in batches:
            found = list(shingle_sets(batch.column(0).to_pylist(), hasher))
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in found], pa.int64()),
                                              pa.array([s.tobytes() for s in found], pa.binary())],
                                             names=["set_key", "members"])

    chosen = docs.join(wanted, (text_key() == F.col("wanted_key"))
                       & F.col("doc_id").cast("long").eqNullSafe(F.col("wanted_id")), "left_semi")
    return stored(chosen.select(column_text().alias("text")).mapInArrow(members, MEMBER_SCHEMA), "compared-sets")


def exact_links(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys that really link."""
    def compare(batches):
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            linked = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(WHOLE * shared >= PART * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = arrays.select(F.col("set_key").alias("a"), F.col("members").alias("left"))
    right = arrays.select(F.col("set_key").alias("b"), F.col("members").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(compare, "a long, b long"))


class PairTests:
    """Compares pairs of sets exactly, each pair once, and reads the text of
    each set once."""

    def __init__(self, docs: DataFrame, sets: DataFrame):
        self.docs, self.sets = docs, sets
        self.tested = self.arrays = None

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that link, without those tested before."""
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "new-pairs")
        self.tested = pairs if self.tested is None else self.tested.unionByName(pairs)
        close = stored(within_bound(self.sets, pairs), "bounded-pairs")
        ends = close.select(F.col("a").alias("set_key")).union(close.select("b")).distinct()
        if self.arrays is not None:
            ends = ends.join(self.arrays.select("set_key"), "set_key", "left_anti")
        ends = stored(ends, "new-sets")
        if self.arrays is None:
            self.arrays = set_members(self.docs, self.sets, ends)
        elif not ends.isEmpty():
            self.arrays = self.arrays.unionByName(set_members(self.docs, self.sets, ends))
        return stored(exact_links(close, self.arrays), "links")


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id.

    Documents with equal sets, and documents linked by similar ones, share the
    smallest doc_id among them. NULL texts and texts without words link with
    nothing. Repeated rows stay repeated; an empty table gives an empty result.
    """
    every = stored(describe_sets(docs), "shingle-sets")
    classes = common_classes(every)
    rows = every.where("counters IS NULL")
    sets = rows.where("n_shingles > 0")
    met = stored(shared_tokens(rarest_shingles(docs, classes)), "shared-shingles")
    signed = sets.groupBy("set_key").agg(F.first("signature").alias("signature"))
    met = stored(met.join(signed, "set_key"), "signed-shingles")

    tests = PairTests(docs, sets)
    to_hubs = tile_pairs(met.withColumn("component", F.col("set_key")))
    nearest = to_hubs.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("hub")).select("a", F.col("hub.b").alias("b"))
    joined = connected_components(tests.links(nearest))

    partners, order = PARTNERS, Window.partitionBy("a").orderBy("distance", "b")
    while True:
        owned = (met.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left")
                 .withColumn("component", F.coalesce("component", "set_key")))
        # One partner more than is tried tells whether any are left.
        near = stored(tile_pairs(owned, partners + 1).withColumn("place", F.dense_rank().over(order))
                      .where(F.col("place") <= partners + 1).distinct(), "near-pairs")
        links = tests.links(near.where(F.col("place") <= partners))
        if not links.isEmpty():
            joined = connected_components(links.union(joined.select("node", "component")))
        waiting = near.where(F.col("place") > partners).select(F.col("a").alias("set_key")).distinct()
        if waiting.isEmpty():
            break
        met = stored(met.join(met.join(waiting, "set_key", "left_semi").select("token").distinct(), "token", "left_semi"),
                     "waiting-shingles")
        partners *= MORE
    joined = joined.withColumnRenamed("node", "set_key")

    owned = rows.join(joined, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = owned.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return owned.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = find_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    doc_id; all columns are kept."""
    chosen = (find_near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("doc_id", "text_key").agg(F.count("*").alias("repeats")))
    return keep_rows(docs, chosen)
