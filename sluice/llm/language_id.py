"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier over
letter trigrams decides between the languages that have the bit set and those
that do not. A text gets the language whose codeword loses least against the
weighted bit decisions; close calls are flagged as ambiguous.
"""

from __future__ import annotations

import functools
import itertools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import column_text, map_columns

UNDETERMINED = "und"
# About this many labelled documents of each language are used to fit.
FIT_DOCUMENTS = 1_000
# Scores below this are flagged as ambiguous.
AMBIGUOUS = 0.8
GRAMS = 1 << 18
# Neighbouring trigrams repeat the same evidence, so each counts in part.
EVIDENCE = 0.3


@dataclass
class LanguageModel:
    """Languages, their codewords (+1/-1) and each bit's classifier."""

    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # trigrams x bits
    priors: np.ndarray  # bits


@functools.cache
def letter_ids() -> np.ndarray:
    """0 for characters that are no letters, else 1 to 63; a-z stay apart
    from each other and from other letters."""
    ids = np.zeros(sys.maxunicode + 1, dtype=np.int32)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            ids[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
    return ids


def trigrams(text: str) -> np.ndarray:
    """Ids of all letter trigrams of a text, word edges included; empty if
    the text has no letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ids = letter_ids()[codes]
    if not ids.any():
        return np.zeros(0, dtype=np.int32)
    ids = np.concatenate(([0], ids, [0]))
    grams = (ids[:-2] << 12) | (ids[1:-1] << 6) | ids[2:]
    return grams[ids[1:-1] > 0]


def codewords(n: int) -> np.ndarray:
    """One row of +1/-1 bits for each of n classes: every split of the
    classes for few of them, else random splits with many bits."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        bits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(bits, dtype=float).T
    return np.random.default_rng(7).choice([-1.0, 1.0], size=(n, int(15 * np.log2(n))))


def fit_languages(labelled: DataFrame, per_language: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit on text and lang of labelled documents.

    A hash of the text picks about ``per_language`` documents of each
    language. Their trigrams are counted on the executors; the driver gets at
    most one count for each language and trigram id. Rows without text or
    a known lang are left out.
    """
    known = labelled.select("text", "lang").where(f"text IS NOT NULL AND lang <> '{UNDETERMINED}'")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.ones((0, 1)), np.zeros((GRAMS, 1)), np.zeros(1))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*[c.to_pylist() for c in batch.columns]):
                found.setdefault(lang, []).append(trigrams(text))
            for lang, grams in found.items():
                totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(grams), minlength=GRAMS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), type=pa.string()), pa.array(seen),
                                              pa.array(counts[seen])], names=["lang", "gram", "n"])

    rows = (sample.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), GRAMS))
    counts[[languages.index(x) for x in rows["lang"]], rows["gram"]] = rows["n"]
    rates = (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [((codes > 0) * 1.0), ((codes < 0) * 1.0)]
    on, off = (np.maximum(s.T @ rates, 1e-12) / np.maximum(s.sum(axis=0), 1)[:, None] for s in sides)
    shares = np.array([sizes[x] for x in languages], dtype=float)
    priors = np.log((sides[0].T @ shares + 1) / (sides[1].T @ shares + 1))
    # Trigrams never seen in the sample say nothing about any bit.
    weights = np.where(counts.sum(axis=0)[:, None] > 0, np.log(on / off).T, 0.0)
    return LanguageModel(languages, codes, np.ascontiguousarray(weights, dtype=np.float32), priors)


def decode_bits(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Score of each class: soft-max of minus the loss of its codeword."""
    loss = np.logaddexp(0, -codes * margins).sum(axis=1)
    scores = np.exp(loss.min() - loss)
    return scores / scores.sum()


def predict(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, score and whether the call is close."""
    grams = trigrams(text or "")
    if not len(grams) or not model.languages:
        return UNDETERMINED, 0.0, True
    margins = model.priors + EVIDENCE * model.weights.take(grams, axis=0).sum(axis=0)
    scores = decode_bits(margins, model.codes)
    best = int(scores.argmax())
    return model.languages[best], float(scores[best]), bool(scores[best] < AMBIGUOUS)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, ambiguous.

    A text that is NULL or has no letters is ``und`` with score 0. Repeated
    rows stay repeated and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        fitted = shared.value
        return lambda ids, texts: (ids, *zip(*[predict(t, fitted) for t in texts])) if ids else ([],) * 4

    return map_columns(docs.select("doc_id", column_text().alias("text")), ["doc_id", "text"],
                       "doc_id long, lang_pred string, score double, ambiguous boolean", make)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language can be told, all columns kept.

    A model without languages tells none, so every text with letters stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(text: str | None) -> bool:
        if not shared.value.languages:
            return len(trigrams(text or "")) > 0
        return predict(text, shared.value)[0] != UNDETERMINED

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array(list(map(kept, texts)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out():
    """Whether a document is kept from fitting: a quarter, by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, fitting on three quarters."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(documents.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "ambiguous")
