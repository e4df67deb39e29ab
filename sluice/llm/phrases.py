"""Collocations: phrases of two to five words that occur together more often than their
parts would by chance.

Phrases grow word by word. At every length the commonest shorter phrases and the
commonest words carry ranks; pairs of ranks are counted in square tiles, by direct
address where a tile is busy and as sorted codes where it is sparse. Frequent phrases are
then ranked again for the next length. Phrases with a part that is certainly rare are
never counted: a bitmap of fixed size tells.

A phrase is counted as a shorter phrase and the word after it, so its words and its parts
come from joins with the frequent phrases one word shorter. Only the words of the best
phrases are looked up in the texts, to spell them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.batches import column_text
from sluice.llm.running import stored
from sluice.llm.shingles import GAP, TOGETHER, WordHasher, encoded, mix

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Characters that end a piece; phrases never cross them. Blanks separate words.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_WORD = re.compile(rb"[^ \t.,;:!?\n\x0b\x0c\r]+")
# So many phrases of a length, and so many words, carry ranks; a tile has SIDE x SIDE pairs.
RANKED, SIDE = 2048, 512
# A tile is counted by direct address if it gets more pairs at a time than one in BUSY of its cells.
BUSY = 64
# Codes held before they are sorted and passed on.
HELD = 2_000_000
BITMAP_WORDS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
COUNTS = "first long, word long, n long"
ANY_WORD = 0


@dataclass
class Bitmap:
    """A set of codes in a fixed size; a few other codes may seem to be in it."""
    bits: np.ndarray

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        word = (codes >> np.uint64(6)) & np.uint64(BITMAP_WORDS - 1)
        return (self.bits[word.astype(np.int64)] >> (codes & np.uint64(63))) & np.uint64(1) == 1


@dataclass
class Ranking:
    """What every task knows of the phrases of one length: the commonest ones by rank,
    and a bitmap in which every frequent one has its bit."""
    codes: np.ndarray       # sorted
    ranks: np.ndarray       # rank of each code
    bitmap: Bitmap

    def rank(self, codes: np.ndarray) -> np.ndarray:
        """Ranks of codes; -1 for those without."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], -1)


def extended(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of phrases with one more word each."""
    return mix(codes * np.uint64(_BASE) + words)


@dataclass
class Words:
    """The words of neighbouring texts, joined to ``data``."""
    data: bytes
    languages: list[str]    # of each text
    owners: np.ndarray      # each word's text
    codes: np.ndarray       # equal words have equal codes, if their language is the same
    starts: np.ndarray      # the byte at which each word begins
    pieces: np.ndarray      # the number of the piece that each word stands in


def language_salt(name: str) -> int:
    return zlib.crc32(encoded(name)) << 32 | zlib.adler32(encoded(name))


def texts_in_words(batches, hasher: WordHasher) -> Iterator[Words]:
    """The words of all texts of the batches (lang, text), about a megabyte at a time."""
    is_end = np.zeros(256, dtype=np.int64)
    is_end[list(PIECE_ENDS)] = 1
    for batch in batches:
        parts, languages, size = [], [], 0
        rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for number, (language, text) in enumerate(rows, start=1):
            parts.append(encoded(text) + GAP)
            languages.append(language)
            size += len(parts[-1])
            if size < TOGETHER and number < len(rows):
                continue
            data = b"".join(parts)
            hashes, starts = hasher(data)
            ends = np.cumsum([len(p) for p in parts])
            # The gap after each text holds a word of its own, which counts nowhere.
            real = np.ones(len(starts), dtype=bool)
            real[np.searchsorted(starts, ends - len(GAP) + 1)] = False
            hashes, starts = hashes[real], starts[real]
            owners = np.searchsorted(ends, starts, side="right")
            salts = np.array([language_salt(x) for x in languages], dtype=np.uint64)
            pieces = np.cumsum(is_end[np.frombuffer(data, np.uint8)])[starts] + owners
            yield Words(data, languages, owners, mix(hashes + salts[owners]), starts, pieces)
            parts, languages, size = [], [], 0


def phrases_of(codes: np.ndarray, pieces: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of this length begin, and the codes of all of them. Both arrays of
    words stay aligned: entry i is the phrase that begins at word i."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = codes[:n]
    for k in range(1, length):
        found = extended(found, codes[k:k + n])
    return np.flatnonzero(pieces[:n] == pieces[length - 1:]), found


class TileCounts:
    """Counts of pairs of a phrase and the word after it."""

    def __init__(self):
        self.tiles: dict[int, np.ndarray] = {}
        self.pairs_of: dict[int, np.ndarray] = {}
        self.sparse: list[np.ndarray] = []
        self.held = 0

    def add(self, pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Count pairs, given as two rows of codes; ``left`` and ``right`` are ranks, or -1."""
        side = RANKED // SIDE
        tile = np.where((left >= 0) & (right >= 0), left // SIDE * side + right // SIDE, side * side)
        sizes = np.bincount(tile, minlength=side * side + 1)
        rest = np.ones(pairs.shape[1], dtype=bool)
        for t in np.flatnonzero(sizes[:-1] * BUSY > SIDE * SIDE):
            own = tile == t
            rest &= ~own
            cell = left[own] % SIDE * SIDE + right[own] % SIDE
            if t not in self.tiles:
                self.tiles[t], self.pairs_of[t] = np.zeros(SIDE * SIDE, np.int64), np.zeros((2, SIDE * SIDE), np.uint64)
            self.tiles[t] += np.bincount(cell, minlength=SIDE * SIDE)
            self.pairs_of[t][:, cell] = pairs[:, own]
        self.sparse.append(pairs[:, rest])
        self.held += self.sparse[-1].shape[1]

    def sorted_pairs(self) -> pa.RecordBatch:
        """The sparse pairs held so far, each with its count; they are then let go."""
        pairs = np.concatenate(self.sparse or [np.zeros((2, 0), np.uint64)], axis=1)
        self.sparse, self.held = [], 0
        codes = extended(*pairs)
        order = np.argsort(codes)
        codes = codes[order]
        begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        return count_batch(pairs[:, order[begins]], np.diff(np.append(begins, len(codes))))

    def busy_tiles(self) -> Iterator[pa.RecordBatch]:
        for t, counts in self.tiles.items():
            used = np.flatnonzero(counts)
            yield count_batch(self.pairs_of[t][:, used], counts[used])


def count_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in pairs), pa.array(counts.astype(np.int64))],
                                      names=["first", "word", "n"])


def frequent_phrases(texts: DataFrame, length: int, words: Ranking | None, shorter: Ranking | None) -> DataFrame:
    """(code, first, word, n) of the phrases of this length that occur often enough:
    ``word`` is the last word's code, ``first`` that of all before it. Before a single word
    stands the salt of its language. Under ``ANY_WORD`` all words of a language count."""
    def count(batches):
        hasher, counts = WordHasher(BLANKS + PIECE_ENDS), TileCounts()
        for words_found in texts_in_words(batches, hasher):
            codes, pieces = words_found.codes, words_found.pieces
            if length == 1:
                salts = np.array([language_salt(x) for x in words_found.languages], dtype=np.uint64)
                languages, none = salts[words_found.owners], np.full(len(codes), -1)
                counts.add(np.stack([languages, codes]), none, none)
                languages, sizes = np.unique(languages, return_counts=True)
                yield count_batch(np.stack([languages, np.full_like(languages, ANY_WORD)]), sizes)
            else:
                at, _ = phrases_of(codes, pieces, length)
                _, parts = phrases_of(codes, pieces, length - 1)
                at = at[shorter.bitmap.may_hold(parts[at]) & shorter.bitmap.may_hold(parts[at + 1])]
                pairs = np.stack([parts[at], codes[at + length - 1]])
                counts.add(pairs, shorter.rank(pairs[0]), words.rank(pairs[1]))
            if counts.held >= HELD:
                yield counts.sorted_pairs()
        yield counts.sorted_pairs()
        yield from counts.busy_tiles()

    def with_codes(batches):
        for batch in batches:
            first, word = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
            codes = word if length == 1 else extended(first, word)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *batch.columns], names=["code", "first", "word", "n"])

    counted = texts.mapInArrow(count, COUNTS).groupBy("first", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return counted.mapInArrow(with_codes, f"code long, {COUNTS}")


def bitmap(codes: DataFrame) -> Bitmap:
    """The bitmap of a column ``code``."""
    found = codes.groupBy((F.shiftrightunsigned("code", 6).bitwiseAND(BITMAP_WORDS - 1)).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(code & 63 AS INT))")).alias("bits")).toPandas()
    bits = np.zeros(BITMAP_WORDS, dtype=np.uint64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return Bitmap(bits)


def ranking(frequent: DataFrame) -> Ranking:
    """Ranks for the commonest phrases and a bitmap of all; both have a fixed size."""
    top = frequent.orderBy(F.desc("a"), "code").limit(RANKED).collect()
    codes = np.array([r["code"] for r in top], dtype=np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Ranking(codes[order], order, bitmap(frequent))


def single_words(frequent: DataFrame) -> DataFrame:
    """Frequent words as phrases, in the columns of ``longer_phrases``."""
    none = F.array().cast("array<long>")
    return frequent.select("code", F.col("first").alias("language"), "first", "word", F.col("first").alias("rest"), F.array("code").alias("words"),
                           F.col("n").alias("a"), none.alias("lefts"), none.alias("rights"))


def longer_phrases(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases put together from those one word shorter: the one without the last
    word (``first``) and the one without the first word (``rest``). Both are frequent too.

    ``a`` is how often a phrase occurs; ``lefts`` and ``rights`` are how often the parts
    before and after each cut do."""
    before = shorter.select(F.col("code").alias("first"), F.col("rest").alias("inner"), "language", "words", F.col("a").alias("l"), "lefts")
    after = shorter.select(F.col("first").alias("inner"), "word", F.col("code").alias("rest"), F.col("a").alias("r"), "rights")
    return frequent.join(before, "first").join(after, ["inner", "word"]).select(
        "code", "language", "first", "word", "rest", F.concat("words", F.array("word")).alias("words"), F.col("n").alias("a"),
        F.concat("lefts", F.array("l")).alias("lefts"), F.concat(F.array("r"), "rights").alias("rights"))


def weakest_cut():
    """The cut with the lowest score: how much more often, in thousandths, the two parts
    stand together than if words came in any order."""
    a, n, left, right = (f"CAST({c} AS DECIMAL(38, 0))" for c in ("a", "n", "l", "rights[k]"))
    return F.expr(f"array_min(transform(lefts, (l, k) -> struct((1000 * {a} * {n}) div ({left} * {right}) AS score, k, l, rights[k] AS r)))")


def best(phrases: DataFrame, position, group: str, order: list, top: int) -> DataFrame:
    """The rows of each group whose ``position`` in this order is ``top`` or less, with
    that position as ``rank``. A group's best are among the best of each of its parts."""
    for keys in ([group, "part"], [group]):
        phrases = phrases.withColumn("rank", position.over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return phrases


SPELLED = pa.schema([("word", pa.int64()), ("lang", pa.string()), ("spelling", pa.string())])


def spelled(texts: DataFrame, wanted: Bitmap) -> DataFrame:
    """(word, lang, spelling) of the wanted words. A few others may be among them."""
    def run(batches):
        hasher, seen = WordHasher(BLANKS + PIECE_ENDS), set()
        for words in texts_in_words(batches, hasher):
            at = np.flatnonzero(wanted.may_hold(words.codes))
            codes, first = np.unique(words.codes[at], return_index=True)
            rows = [(code, words.languages[words.owners[i]], _WORD.match(words.data, words.starts[i]).group().lower().decode("utf-8", "replace"))
                    for code, i in zip(codes.view(np.int64).tolist(), at[first].tolist()) if code not in seen]
            if len(seen) > HELD:
                seen.clear()
            seen.update(row[0] for row in rows)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SPELLED.types)], schema=SPELLED)

    found = texts.mapInArrow(run, "word long, lang string, spelling string")
    return found.groupBy("word").agg(F.first("lang").alias("lang"), F.first("spelling").alias("spelling"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a (how often it
    occurs), l and r (how often the parts at its weakest cut do), n (words of the
    language) and score, floor(1000 * a * n / (l * r)).

    Texts are read without regard to A-Z case, in pieces between punctuation marks and
    line breaks. Phrases that occur less than ``LEAST_COUNT`` times are left out, and so
    are those that only occur inside one longer phrase. Ties go to the more frequent
    phrase, then to the first in byte order; of equal cuts the first counts. NULL texts
    are empty, NULL languages are "und", repeated rows count each time, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), column_text().alias("text"))
    counted = stored(frequent_phrases(texts, 1, None, None), "counted-words")
    totals = counted.where(F.col("word") == ANY_WORD).select(F.col("first").alias("language"), "n")
    found = [single_words(counted.where(F.col("word") != ANY_WORD))]
    words = ranking(found[0])
    for length in range(2, LONGEST + 1):
        shorter = ranking(found[-1]) if length > 2 else words
        found.append(stored(longer_phrases(frequent_phrases(texts, length, words, shorter), found[-1]), "frequent-phrases"))
    phrases = reduce(DataFrame.unionByName, found[1:])

    # A phrase that any longer one always contains is also always part of one a word longer.
    longer = reduce(DataFrame.unionByName, found[2:]).select(F.explode(F.array("first", "rest")).alias("code"), F.col("a").alias("longer"))
    covered = longer.groupBy("code").agg(F.max("longer").alias("longer"))
    free = phrases.join(covered, "code", "left").where("longer IS NULL OR longer < a")
    scored = free.join(totals, "language").withColumn("cut", weakest_cut()).select(
        "code", "language", "words", "a", "cut.l", "cut.r", "n", "cut.score", (F.col("code") % 64).alias("part"))

    # Equal phrases share a place here: their order is known once they are spelled.
    order = [F.desc("score"), F.desc("a")]
    chosen = stored(best(scored, F.rank(), "language", order, top).drop("rank"), "best-phrases")
    places = chosen.select("code", F.posexplode("words").alias("place", "word"))
    spellings = places.join(spelled(texts, bitmap(places.select(F.col("word").alias("code")))), "word").groupBy("code").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelling"))),
                                                                lambda w: w["spelling"]), " ").alias("phrase"))
    ranked = best(chosen.join(spellings, "code"), F.row_number(), "lang", [*order, "phrase"], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
