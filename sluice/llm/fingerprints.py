"""Fingerprints of texts from closed syncmers, in built-in Spark expressions.

A window of ``WINDOW`` words is an anchor when the smallest of its inner pairs of
neighbouring words, by hash, lies at one of its two ends. Whether a window is an anchor
depends on its own words alone, so an edit changes only the anchors that it touches. A
fingerprint lists a text's anchors in order, each with its distance from the anchor
before it; two texts agree in an anchor when both its value and that distance are the
same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import column_text

WINDOW = 8
# This many blanks stand before and after the words, so that texts shorter than a
# window have anchors too. Each window holds two words or more, if the text does.
EDGE = WINDOW - 2
# A word: characters without white space; in scripts that put no spaces between words
# (Thai, Lao, Burmese, Khmer, Chinese and Japanese), each character.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _all_of(conditions: list[Column]) -> Column:
    """All conditions hold; later ones are not looked at once one has failed."""
    return reduce(lambda rest, condition: condition & rest, reversed(conditions))


def anchors(text: Column) -> Column:
    """The anchors of a text in order: structs of ``at``, the word at which the window
    begins (negative where it begins before the text), and its ``value``."""
    blanks = F.array_repeat(F.lit(""), EDGE)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    pairs = WINDOW - 1

    def chosen(words: Column) -> Column:
        def order(word: Column, i: Column) -> Column:
            following = F.get(words, i + 1)
            return F.when((word == "") & (following == ""), (1 << 31) - 1).otherwise(F.hash(word, following))

        def lowest_at_an_end(order: Column) -> Column:
            def holds(i: Column) -> Column:
                first, final = F.get(order, i), F.get(order, i + pairs - 1)
                return (_all_of([first <= F.get(order, i + k) for k in range(1, pairs)])
                        | _all_of([final <= F.get(order, i + pairs - 1 - k) for k in range(1, pairs)]))
            return F.filter(F.sequence(F.lit(0), F.size(order) - WINDOW), holds)

        value = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
        return F.transform(_let(F.transform(words, order), lowest_at_an_end),
                           lambda i: F.struct((i - EDGE).alias("at"), value(i).alias("value")))

    return F.when(F.size(words) > 0, _let(F.concat(blanks, words, blanks), chosen))


def fingerprint(text: Column) -> Column:
    """A text's anchors as one string: of each, eight hexadecimal digits of its value,
    ``+`` and its distance from the anchor before it, separated by spaces. Equal texts
    have equal fingerprints, and so have texts that differ in white space only; NULL
    and texts without words have an empty one."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda anchor, i: F.concat(
            F.lpad(F.hex(anchor["value"].bitwiseAND(0xFFFFFFFF)), 8, "0"), F.lit("+"),
            (anchor["at"] - F.coalesce(F.get(found, i - 1)["at"], F.lit(-EDGE))).cast("string"))), " ")

    return F.coalesce(_let(anchors(text), listed), F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """The share of their distinct anchors on which two fingerprints agree, 0 to 1.
    Two empty fingerprints are alike."""
    a, b = (F.array_distinct(F.split(x, " ")) for x in (left, right))
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(2 * shared / (F.size(a) + F.size(b)))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_chars, fingerprint. NULL texts count as empty,
    repeated rows stay repeated and an empty table gives an empty result."""
    text = column_text()
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint(text).alias("fingerprint"))
