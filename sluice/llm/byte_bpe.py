"""Byte-level BPE encoding and decoding in time linear in the text.

A valid BPE encoding is one whose neighbouring tokens are all compatible: the
merges of the two tokens' joined bytes give back exactly these two tokens. An
Aho-Corasick automaton finds the longest token at each place (bytes mapped to
Latin-1 characters); the encoder takes the longest, falls back to shorter
prefixes when a pair is incompatible, and never enters a dead end twice.
"""

from __future__ import annotations

import base64
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import column_text, in_parts
from sluice.llm.pieces import MEMO_LENGTH, SPLIT_PATTERN, ChunkMemo, RecentMemo, WordTable, list_array, pack_ids

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The memo of token pairs holds up to twice as many, about 50 MB.
MEMO_PAIRS = 150_000
# Words with different punctuation around them share their pieces, about 25 MB.
MEMO_PIECES = 50_000
_ENCODERS: dict[int, "ByteBpe"] = {}


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class ByteBpe:
    """Encodes and decodes with one vocabulary of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.span = max(map(len, ranks), default=1)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chunks, self.pieces = ChunkMemo(self.encode), RecentMemo(MEMO_PIECES)
        self.pairs = RecentMemo(MEMO_PAIRS)
        self.prefixes: dict[int, int] = {}
        self.encode_texts = WordTable(self.chunks, lambda words: map(self.encode, words)).encode_texts

    def merge(self, data: bytes) -> list[int]:
        """Ids by repeated merging of the lowest-ranked pair (short input)."""
        rank_of, never = self.ranks.get, 1 << 60
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i:i + 2] = [joined := parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(joined + parts[i + 1], never)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + joined, never)
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging both tokens' bytes gives these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs.find((left, right))
        if known is None:
            known = self.merge(self.token[left] + self.token[right]) == [left, right]
            self.pairs.keep((left, right), known)
        return known

    def longest(self, text: str) -> int:
        """The longest token that the text begins with, or -1."""
        data = text[:self.automaton.longest_prefix(text)].encode("latin-1")
        while data and data not in self.ranks:
            data = data[:-1]
        return self.ranks[data] if data else -1

    def shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        known = self.prefixes.get(token)
        if known is None:
            data = self.token[token]
            known = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
            self.prefixes[token] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, span = data.decode("latin-1"), self.span
        token_of, pairs = self.token, self.pairs
        dead = set()
        ids: list[int] = []
        at, last, token = 0, -1, self.longest(text[:span])
        while at < len(data):
            while token >= 0:
                end = at + len(token_of[token])
                if end not in dead and (last < 0 or pairs.get((last, token)) or self.compatible(last, token)):
                    break
                token = self.shorter(token)
            if token >= 0:
                ids.append(token)
                at, last = end, token
                if at < len(data):
                    token = self.longest(text[at:at + span])
            elif ids:
                dead.add(at)
                token = ids.pop()
                at -= len(token_of[token])
                last = ids[-1] if ids else -1
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers, each match of the split
        pattern encoded on its own."""
        ids = []
        for piece in self.split(text):
            known = self.pieces.get(piece) or self.pieces.find(piece)
            if known is None:
                known = pack_ids(self.encode_piece(piece.encode("utf-8")))
                if len(piece) <= MEMO_LENGTH:
                    self.pieces.keep(piece, known)
            ids.append(known)
        return b"".join(ids)


def _encoder(lines: bytes) -> ByteBpe:
    """The encoder of this vocabulary, built once per Python process."""
    key = hash(lines)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ByteBpe(read_ranks(lines))
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """One row per document: doc_id, ids (array of int).

    A NULL or empty text has no ids. Repeated rows stay repeated and an empty
    table gives an empty result. The vocabulary file is read once and sent to
    the executors; it has about a megabyte whatever the corpus.
    """
    with open(ranks_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encode = _encoder(vocabulary.value).encode_texts
        for batch in in_parts(batches):
            doc_ids, texts = batch.columns
            yield pa.RecordBatch.from_arrays([doc_ids, list_array(list(encode(texts.to_pylist())), pa.int32())],
                                             names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), column_text().alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """One row per encoded document: doc_id, ids, decoded (binary)."""
    with open(ranks_file, "rb") as f:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, ids array<int>, decoded binary"

    def run(batches):
        ranks = read_ranks(vocabulary.value)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in in_parts(batches):
            doc_ids, ids = batch.columns
            values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            # Only one text's ids at a time become Python numbers, which take ten times the room.
            decoded = [b"".join([tokens[i] for i in values[a:b].tolist()]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, ids, pa.array(decoded, type=pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, schema)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    decoded = decode_ids(encode_texts(documents, ranks_file), ranks_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
