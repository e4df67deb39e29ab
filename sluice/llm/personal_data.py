"""Find personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text as it stands. Then small transducers undo disguises (look-alike and
full-width characters, hidden characters, spelled digits, "at" and "dot"),
keeping for every normalised character the source characters it came from. New
finds in the normalised text are mapped back to source positions.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import column_text, map_columns

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοΟ", "aeopcyxijsABEKMHOPCTXIJSoO"))
HIDDEN = "­​‌‍⁠﻿"
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
               "eight": "8", "nine": "9"}
_ODD = re.compile(f"[{HIDDEN}{''.join(LOOK_ALIKES)}٠-٩۰-۹०-९。！-～]")
_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DIGIT_RUN = re.compile(rf"(?<![^\W_]){_DIGIT_WORD}(?:[ -]{_DIGIT_WORD}){{2,}}(?![^\W_])", re.IGNORECASE)
# One or two spelled digits count only between digits, or as part of an IP address.
_FEW_DIGITS = re.compile(rf"(?<=[0-9][ -]){_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})?(?=[ -][0-9])", re.IGNORECASE)
_IP_PART = f"(?:[0-9]{{1,3}}|{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})?)"
_SPELLED_IP = re.compile(rf"(?<![^\W_]){_IP_PART}(?:\.{_IP_PART}){{3}}(?![^\W_])", re.IGNORECASE)
_PLUS = re.compile(r"(?<![^\W_])plus (?=[0-9])", re.IGNORECASE)
_MARKED = re.compile(r" ?[\[({<] ?(at|dot) ?[\])}>] ?", re.IGNORECASE)
_SPOKEN = re.compile(r"(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)+)|"
                     r"(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])", re.IGNORECASE)

# What a lower-case text holds wherever one of the patterns above but _ODD matches.
_HINT = re.compile(rf"dot|plus [0-9]|[\[({{<] ?at ?[\])}}>]|{_DIGIT_WORD}[ .-](?:[0-9]|{_DIGIT_WORD})|[0-9]\.{_DIGIT_WORD}")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised data, by start and then kind."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match.groups()):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


@dataclass
class Normalised:
    """A text and, for each of its characters, the source span it stands for."""

    text: str
    starts: list[int]
    ends: list[int]

    def rewrite(self, pattern: re.Pattern, replace) -> "Normalised":
        """Replace each match; new characters stand for the whole match, or
        for one source part each where as many parts as characters exist."""
        parts, starts, ends, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            new = replace(match)
            parts += [self.text[done:match.start()], new]
            starts += self.starts[done:match.start()]
            ends += self.ends[done:match.start()]
            pieces = [m.span() for m in re.finditer(r"[^ -]+", match[0])]
            if len(pieces) != len(new):
                pieces = [(0, match.end() - match.start())] * len(new)
            starts += [self.starts[match.start() + a] for a, _ in pieces]
            ends += [self.ends[match.start() + b - 1] for _, b in pieces]
            done = match.end()
        if not done:
            return self
        return Normalised("".join(parts) + self.text[done:], starts + self.starts[done:], ends + self.ends[done:])


def _plain_character(match: re.Match) -> str:
    character = match[0]
    if character in HIDDEN:
        return ""
    if character == "。":
        return "."
    return LOOK_ALIKES.get(character) or unicodedata.normalize("NFKC", str(unicodedata.decimal(character, character)))


def _marked_sign(match: re.Match) -> str:
    return "@" if match[1].lower() == "at" else "."


def _spoken_sign(match: re.Match) -> str:
    return "@" if match[0].strip().lower() == "at" else "."


def _spelled_digits(match: re.Match) -> str:
    return "".join(DIGIT_WORDS[w.lower()] for w in re.findall(r"[^ -]+", match[0]))


def _spelled_ip(match: re.Match) -> str:
    return re.sub(r"[a-z]+[ -]?", lambda m: DIGIT_WORDS[m[0].rstrip(" -")], match[0].lower())


def normalise(text: str) -> Normalised | None:
    """The text without disguises, or None if nothing looks disguised."""
    if not (not text.isascii() and _ODD.search(text) or _HINT.search(text.lower())):
        return None
    found = Normalised(text, list(range(len(text))), list(range(1, len(text) + 1)))
    for pattern, replace in ((_ODD, _plain_character), (_DIGIT_RUN, _spelled_digits),
                             (_FEW_DIGITS, _spelled_digits), (_PLUS, lambda m: "+"), (_MARKED, _marked_sign),
                             (_SPOKEN, _spoken_sign), (_SPELLED_IP, _spelled_ip)):
        found = found.rewrite(pattern, replace)
    return found if found.text != text else None


def disguised_spans(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further finds after undoing disguises, as source positions; those that
    lie inside a plain find of the same kind are left out."""
    normalised = normalise(text)
    if normalised is None:
        return []
    added = []
    for kind, a, b in plain_spans(normalised.text):
        start, end = normalised.starts[a], normalised.ends[b - 1]
        if text[start:end] != normalised.text[a:b] and not any(k == kind and s <= start and end <= e for k, s, e in plain):
            added.append((kind, start, end))
    return added


def join_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, plain and spans.

    Both are strings of kind:start:end in code points; ``plain`` lists the
    undisguised data, ``spans`` all of it. NULL and empty texts have none.
    Repeated rows stay repeated and an empty table gives an empty result.
    """
    def find(ids, texts):
        plain = [plain_spans(t) for t in texts]
        every = [sorted(p + disguised_spans(t, p), key=lambda x: (x[1], KINDS.index(x[0]))) for t, p in zip(texts, plain)]
        return ids, list(map(join_spans, plain)), list(map(join_spans, every))

    return map_columns(docs.select("doc_id", column_text().alias("text")), ["doc_id", "text"],
                       "doc_id long, plain string, spans string", lambda: find)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain forms,
    and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")
