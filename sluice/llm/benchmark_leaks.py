"""Find benchmark passages in training documents, changed words included.

Spaced seeds hash some positions of a window of words and ignore the others,
so a changed word spoils few hashes. Where a document and a benchmark item share
a seed hash, both are laid side by side, and the best stretch around the hit
counts as a leak if it is long enough and nearly all of its words agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import column_text
from sluice.llm.shingles import WordHasher, encoded, joined_documents, window_hashes

# Positions that each seed reads in a window of words.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 8), (0, 3, 4, 7, 9))
# Shorter items say too little to tell a leak from common words.
LEAST_WORDS = 5
# So many agreeing words make a leak; all words of an item that has fewer.
LEAK_WORDS = 13
AGREEMENT = 0.8
# The benchmark is compared in blocks of at most about this many characters.
BLOCK_CHARACTERS = 20_000_000
_FILTER_BITS = 22


class SeedIndex:
    """Seed hashes of benchmark items, for look-up by whole documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.hasher = WordHasher()
        known = [(i, w) for i, t in items if len(w := self.hasher(encoded((t or "").lower()))[0]) >= LEAST_WORDS]
        self.ids = [i for i, _ in known]
        self.items = [w for _, w in known]
        self.seeds = []
        for seed in SEEDS:
            found = [window_hashes(x, seed) for x in self.items]
            hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
            order = np.argsort(hashes, kind="stable")
            item = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
            place = np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, int)]).astype(int)[order]
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((seed, hashes[order], item, place, seen))

    def leaks(self, texts: list[str]) -> list[tuple[int, int, int, int, float]]:
        """(text number, item id, first word, words, agreement) of each leak."""
        found = []
        for number, words, begins in joined_documents([t.lower() for t in texts], self.hasher):
            best: dict[tuple[int, int], tuple[int, int, float]] = {}
            for i, shift, doc in self.lined_up(words, begins):
                start, end = begins[doc], begins[doc + 1] - 1
                stretch = best_stretch(words[start:end], self.items[i], shift - start)
                known = best.get((doc, i))
                if stretch and (known is None or (stretch[1] * stretch[2], -stretch[0]) > (known[1] * known[2], -known[0])):
                    best[doc, i] = stretch
            found += sorted((number + doc, self.ids[i], *stretch) for (doc, i), stretch in best.items())
        return found

    def lined_up(self, words: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, where it would begin, document) wherever a seed hash agrees."""
        places = set()
        for seed, hashes, item, place, seen in self.seeds:
            windows = window_hashes(words, seed)
            at = np.flatnonzero(seen[windows >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(hashes, windows[at], side=s) for s in ("left", "right"))
            hit = last > first
            docs = np.searchsorted(begins, at[hit], side="right") - 1
            for p, a, b, doc in zip(at[hit], first[hit], last[hit], docs):
                places.update((int(i), int(p - q), int(doc)) for i, q in zip(item[a:b], place[a:b]))
        return places


def best_stretch(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float] | None:
    """First word, length and agreement of the longest stretch in which a share of
    ``AGREEMENT`` of the words agrees, if it is a leak. ``shift`` is where the item would
    begin in the document."""
    start, end = max(0, shift), min(len(words), shift + len(item))
    same = words[start:end] == item[start - shift:end - shift]
    if not same.any():
        return None
    # A stretch agrees well enough where its sum is not negative: four words that agree pay for one that differs.
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -round(AGREEMENT / (1 - AGREEMENT))))))
    earliest = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    last = int((np.arange(len(sums)) - earliest).argmax())
    agreeing = np.flatnonzero(same[earliest[last]:last]) + earliest[last]
    if len(agreeing) < min(LEAK_WORDS, AGREEMENT * len(item)):
        return None
    first, n_words = int(agreeing[0]), int(agreeing[-1] - agreeing[0]) + 1
    return int(start + first), n_words, len(agreeing) / n_words


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and leaked item: doc_id, item_id,
    first_word, n_words, agreement.

    Items of fewer than ``LEAST_WORDS`` words are never reported, because common
    sentences hold them by chance. Of equally long stretches the first is given.
    NULL texts count as empty, and an empty table gives an empty result. Repeated rows
    are reported as often as they occur; repeated items once for each document row. The benchmark is sent to
    the executors in blocks of bounded size.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, agreement double"
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), column_text().alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), column_text().alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS)
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def search(batches, shared=shared):
            import pyarrow as pa

            index = SeedIndex(shared.value)
            for batch in batches:
                ids, documents = (c.to_pylist() for c in batch.columns)
                found = [(ids[number], *leak) for number, *leak in index.leaks(documents)]
                columns = zip(*found) if found else ([],) * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "first_word", "n_words", "agreement"])

        result = result.unionByName(texts.mapInArrow(search, schema))
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item leaks, all columns kept.

    Documents are judged by their text, so rows with a NULL or repeated
    doc_id are judged right as well.
    """
    key = F.xxhash64(column_text())
    keyed = docs.select(key.alias("doc_id"), "text")
    leaking = find_leaks(keyed, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, key == F.col("_leaking"), "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that leaks into a document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
