"""Store token ids as Simple-8b words.

A 64-bit word holds a 4-bit selector and as many ids as fit at the selector's
width. Ids are packed in blocks whose first words are listed, so blocks can be
packed and read side by side with array operations. A value too wide for any
selector takes an escape word followed by the value itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sluice.llm.batches import column_text
from sluice.llm.pieces import ChunkMemo, WordTable, pack_ids
from sluice.session import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
BLOCK = 1024
# Ids per word and bits per id of selectors 1 to 14; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# Each stored row holds about this many ids of whole documents.
ROW_IDS = 1 << 20
# Words that are encoded in one call.
TOGETHER = 2000
_ENCODERS: dict[int, "WordEncoder"] = {}
FILE_SCHEMA = ("part int, row int, doc_ids array<long>, lengths array<long>, n_values long, block_words array<int>, "
               "words binary")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned values, and each block's first word."""
    values = values.astype(np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    index = np.arange(n)
    left = (np.minimum((index // BLOCK + 1) * BLOCK, n) - index).astype(np.int16)
    # The first selector wide enough for each value; 15 if none is.
    needed, highest = np.ones(n + COUNTS[1], dtype=np.uint8), values.max()
    for width in WIDTHS[1:]:
        if highest >> np.uint64(width):
            needed[:n] += values >> np.uint64(width) > 0
    # What the next 1, 2, 4, ... values need; any number of values is covered by two of these.
    spans = [needed]
    while 2 << len(spans) - 1 <= COUNTS[1]:
        half = 1 << len(spans) - 1
        spans.append(np.maximum(spans[-1][:-half], spans[-1][half:]))
    # The densest selector at each place whose ids all fit and stay in the block.
    selector = np.zeros(n, dtype=np.int8)
    for s in range(len(COUNTS) - 1, 0, -1):
        k = int(COUNTS[s]).bit_length() - 1
        rest = COUNTS[s] - (1 << k)
        selector[(spans[k][:n] <= s) & (spans[k][rest:rest + n] <= s) & (left >= COUNTS[s])] = s
    # Walk all blocks at once, one word a step.
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    active, steps = np.arange(blocks), []
    while len(active):
        steps.append((active, at[active]))
        at[active] += COUNTS[selector[at[active]]]
        active = active[at[active] < ends[active]]
    starts = np.sort(np.concatenate([s for _, s in steps]))
    chosen = selector[starts]
    sizes = np.where(chosen == 0, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), dtype=np.uint64)
    for s in range(1, len(COUNTS)):
        own = chosen == s
        first, word = starts[own], np.full(int(own.sum()), s, dtype=np.uint64)
        for k in range(COUNTS[s]):
            word |= values[first + k] << np.uint64(4 + k * WIDTHS[s])
        words[place[own]] = word
    words[place[chosen == 0] + 1] = values[starts[chosen == 0]]
    return words, place[np.searchsorted(starts, np.arange(blocks) * BLOCK)].astype(np.int32)


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The values of packed words; blocks are walked side by side only where
    escapes occur, everything else is plain array work."""
    selectors = (words & np.uint64(15)).astype(np.int8)
    is_word = np.ones(len(words), dtype=bool)
    if (selectors == 0).any():
        # The word after an escape is a value, not a word of its own.
        at, ends = block_words.astype(np.int64), np.append(block_words[1:], len(words)).astype(np.int64)
        is_word[:] = False
        while len(at):
            is_word[at] = True
            at = at + np.where(selectors[at] == 0, 2, 1)
            keep = at < ends
            at, ends = at[keep], ends[keep]
    where = np.flatnonzero(is_word)
    chosen = selectors[where]
    place = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    values = np.zeros(n, dtype=np.uint64)
    for s in range(1, len(COUNTS)):
        own = chosen == s
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[place[own] + k] = (words[where[own]] >> np.uint64(4 + k * WIDTHS[s])) & mask
    values[place[chosen == 0]] = words[where[chosen == 0] + 1]
    return values


class WordEncoder:
    """The tokenizer and a table of the words that it has encoded."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.encode_texts = WordTable(ChunkMemo(lambda text: pack_ids(self.ids(text))), self.encode_many).encode_texts
        words = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_with_space = np.zeros(max(words.values(), default=0) + 1, dtype=bool)
        self.begins_with_space[[i for word, i in words.items() if word.startswith("\u0120")]] = True

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_many(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word. Words behind a space are encoded as one text, which is
        cut again at the tokens that begin with a space."""
        joined = [w for w in words if w.rfind(" ") == 0 and not w[-1].isspace()]
        found = {}
        for start in range(0, len(joined), TOGETHER):
            group = joined[start:start + TOGETHER]
            ids = np.array(self.ids("".join(group)), dtype=np.int32)
            cuts = np.flatnonzero(self.begins_with_space[ids])
            if len(cuts) == len(group):
                packed, ends = ids.tobytes(), [*(cuts[1:] * 4).tolist(), len(ids) * 4]
                found.update(zip(group, (packed[a:b] for a, b in zip([0, *ends], ends))))
        return [found[w] if w in found else pack_ids(self.ids(w)) for w in words]


def _encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this vocabulary, built once per Python process."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, partitions: int | None = None) -> None:
    """Encode every document and write the ids in ascending doc_id order.

    Each document's ids are followed by the end id. NULL texts count as empty
    and NULL doc_ids come first. An empty table writes no rows. A row of the
    files holds whole documents; ``part`` and ``row`` give their order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        from pyspark import TaskContext

        encode_texts = _encoder(vocabulary.value).encode_texts
        part, row, doc_ids, ids = TaskContext.get().partitionId(), 0, [], []
        end = np.array([END_OF_DOCUMENT], dtype=np.int32)

        def stored():
            lengths = [len(x) + 1 for x in ids]
            values = np.concatenate([a for x in ids for a in (x, end)])
            words, block_words = pack(values)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([row], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([len(values)], pa.int64()),
                pa.array([block_words], pa.list_(pa.int32())), pa.array([words.tobytes()], pa.binary()),
            ], names=["part", "row", "doc_ids", "lengths", "n_values", "block_words", "words"])

        held = 0
        for batch in batches:
            batch_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, encoded in zip(batch_ids, encode_texts(texts)):
                doc_ids.append(doc_id)
                ids.append(encoded)
                held += len(ids[-1]) + 1
                if held >= ROW_IDS:
                    yield stored()
                    row, doc_ids, ids, held = row + 1, [], [], 0
        if doc_ids:
            yield stored()

    texts = docs.select("doc_id", column_text().alias("text"))
    ordered = texts.repartitionByRange(partitions, "doc_id") if partitions else texts.repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The sums that give it
    run over one row for each stored row of about a million ids.
    """
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.select("part", "row", F.coalesce(F.sum("n_values").over(before), F.lit(0)).alias("offset"))

    def decode(batches):
        for batch in batches:
            for r in batch.to_pylist():
                words = np.frombuffer(r["words"], dtype=np.uint64)
                ids = unpack(words, np.array(r["block_words"], dtype=np.int64), r["n_values"]).astype("<u4")
                ends = np.cumsum(np.array(r["lengths"], dtype=np.int64))
                starts = ends - r["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["part"]] * len(ends), pa.int32()), pa.array([r["row"]] * len(ends), pa.int32()),
                    pa.array(r["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(r["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                ], names=["part", "row", "doc_id", "at", "n_tokens", "ids_crc32"])

    rows = stored.mapInArrow(decode, "part int, row int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, ["part", "row"]).select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to token files and read them back."""
    path = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_token_files(spark, path)
