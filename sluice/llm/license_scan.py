"""Find license notices in texts.

Texts are read in overlapping windows of words at several sizes, so every notice
lies whole in a window that is not much longer. MinHash values of each window's
word pairs retrieve similar templates; every value is a band of its own, so a
notice that fills a quarter of its window is retrieved with a probability over
0.9999. A template is reported where the text really contains its word pairs.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.batches import column_text
from sluice.llm.shingles import WHITE_SPACE, WordHasher, encoded, joined_documents, window_hashes

_FREE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
         "Free Software Foundation; either version {} of the License, or (at your option) any later version.")


def _gnu_notices(title: str, short: str, version: str) -> list[str]:
    """The standard header of a GNU license and the ways to name it."""
    number = version.removesuffix(".0")
    names = [f"{title} version {number}", f"{title} v{number}", f"{title} {version}", f"version {number} of the {title}",
             f"{short} version {number}", f"{short} v{number}", f"{short} {version}"]
    names += [f"{word} {short}v{number}" for word in ("the", "under", "GNU")]
    return [_FREE.format("program", title, number), *names]


def _creative_commons(short: str, title: str) -> list[str]:
    return [f"CC {short} 4.0", f"Creative Commons {title} 4.0", f"Creative Commons {title} International 4.0"]


# Licenses with their standard headers and the words that name them.
NOTICES = {
    "all-rights-reserved": ["All rights reserved."],
    "mit": ["MIT License", "MIT licensed", "licensed under MIT", "released under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License v2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "gpl-3.0": _gnu_notices("General Public License", "GPL", "3.0"),
    "gpl-2.0": _gnu_notices("General Public License", "GPL", "2.0"),
    "lgpl-3.0": _gnu_notices("Lesser General Public License", "LGPL", "3.0"),
    "lgpl-2.1": _gnu_notices("Lesser General Public License", "LGPL", "2.1"),
    "agpl-3.0": _gnu_notices("Affero General Public License", "AGPL", "3.0"),
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License version 2.0", "Mozilla Public License 2.0", "MPL 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "BSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD"],
    "cc-by-4.0": _creative_commons("BY", "Attribution"),
    "cc-by-sa-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "cc0-1.0": ["CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
}
# Full texts, one file for each license.
TEXTS = Path(__file__).parent / "licenses"
BANDS = 32
# Windows advance by half their size; the smallest has twice this many words.
STEP = 4
CONTAINMENT = 0.9
# Licenses of one family share over nine tenths of their long texts.
LONG, LONG_CONTAINMENT = 1_000, 0.95
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Punctuation and comment signs separate words as white space does.
SEPARATORS = WHITE_SPACE + b".,;:()\"'-*#/<>[]`"


def known_notices() -> dict[str, list[str]]:
    """NOTICES together with the full license texts."""
    notices = {name: list(texts) for name, texts in NOTICES.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        notices.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return notices


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, (0, 1))


def signatures(pairs: np.ndarray) -> list[np.ndarray]:
    """For each band, the smallest value in every stretch of STEP pairs."""
    padded = np.concatenate([pairs, np.repeat(pairs[-1:], -len(pairs) % STEP)])
    short = (padded >> np.uint64(32)).astype(np.uint32)
    smallest = []
    for factor in _FACTORS:
        values = short * factor
        values = (values ^ (values >> np.uint32(15))) * factor
        smallest.append(np.minimum.reduce([values[k::STEP] for k in range(STEP)]))
    return smallest


class NoticeIndex:
    """Templates by their MinHash values."""

    def __init__(self, notices: dict[str, list[str]]):
        self.hasher = WordHasher(SEPARATORS)
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.pairs = [word_pairs(self.hasher(encoded(t))[0]) for texts in notices.values() for t in texts]
        self.distinct = [np.unique(p) for p in self.pairs]
        self.lengths = [len(p) + 1 for p in self.pairs]
        self.known = []
        signed = [[values.min() for values in signatures(p)] for p in self.pairs]
        for band in range(BANDS):
            values = np.array([s[band] for s in signed], dtype=np.uint32)
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << 16, dtype=bool)
            seen[values >> np.uint32(16)] = True
            self.known.append((values[order], order, seen))

    def scan(self, texts: list[str]) -> list[tuple[int, str, int, int, float]]:
        """(text number, license, first word, words, containment) of each
        notice found."""
        notices = []
        for number, words, begins in joined_documents(texts, self.hasher):
            pairs = word_pairs(words)
            if not len(pairs):
                continue
            found: dict[tuple[int, int], tuple[str, int, int, float]] = {}
            steps, step = signatures(pairs), STEP
            while True:
                # A window is two neighbouring steps; it becomes the next step.
                windows = [np.minimum(s, np.concatenate([s[1:], s[-1:]])) for s in steps]
                for window, template in self.retrieve(windows):
                    if step // 2 < self.lengths[template] <= step or step == STEP and self.lengths[template] <= step:
                        self.verify(pairs, begins, window * step, 2 * step, template, found)
                if step >= max(self.lengths):
                    break
                steps, step = [w[::2] for w in windows], 2 * step
            for name, at, length, share in self.without_overlaps(list(found.values())):
                doc = int(np.searchsorted(begins, at, side="right")) - 1
                notices.append((number + doc, name, at - int(begins[doc]), length, share))
        return notices

    def retrieve(self, windows: list[np.ndarray]) -> set[tuple[int, int]]:
        """(window, template) pairs that agree in a band."""
        agreeing = set()
        for own, (values, templates, seen) in zip(windows, self.known):
            at = np.flatnonzero(seen[own >> np.uint32(16)])
            first, last = (np.searchsorted(values, own[at], side=s) for s in ("left", "right"))
            hit = last > first
            for w, a, b in zip(at[hit], first[hit], last[hit]):
                agreeing.update((int(w), int(t)) for t in templates[a:b])
        return agreeing

    def verify(self, pairs: np.ndarray, begins: np.ndarray, start: int, size: int, template: int, found: dict) -> None:
        """Add each place in the window that holds enough of the notice's word pairs."""
        wanted, length = self.distinct[template], len(self.pairs[template])
        least = (LONG_CONTAINMENT if length >= LONG else CONTAINMENT) * len(wanted)
        hits = start + np.flatnonzero(np.isin(pairs[start:start + size], wanted))
        if len(hits) < least:
            return
        # A notice ends where its document ends, before the gap word.
        limits = begins[np.searchsorted(begins, hits, side="right")] - 1
        ends = np.minimum(hits + length, limits)
        counts = np.searchsorted(hits, ends) - np.arange(len(hits))
        likely = np.flatnonzero(counts >= least)
        places, k = hits[likely], 0

        def held(i: int) -> int:
            return len(np.intersect1d(pairs[hits[i]:ends[i]], wanted))

        while k < len(likely):
            best, most = likely[k], held(likely[k])
            if most < least:
                # Each step to the right adds one pair at most.
                k = int(np.searchsorted(places, places[k] + np.ceil(least - most)))
                continue
            near = likely[k:np.searchsorted(places, places[k] + length - least + 1)]
            fullest = near[counts[near].argmax()] if len(near) else best
            if held(fullest) > most:
                best, most = fullest, held(fullest)
            at = int(hits[best])
            found[template, at] = (self.names[template], at, int(min(length + 1, limits[best] - at)), most / len(wanted))
            k = int(np.searchsorted(places, ends[best]))

    @staticmethod
    def without_overlaps(found: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
        """Of notices that overlap, the one with most words found stays."""
        chosen: list[tuple[str, int, int, float]] = []
        rank = lambda x: (x[3] * x[2], x[3])
        for one in sorted(found, key=lambda x: (x[1], x[0])):
            while chosen and one[1] < chosen[-1][1] + chosen[-1][2] and rank(one) > rank(chosen[-1]):
                chosen.pop()
            if not chosen or one[1] >= chosen[-1][1] + chosen[-1][2]:
                chosen.append(one)
        return chosen


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each notice in a document: doc_id, license, first_word,
    n_words, containment.

    NULL and empty texts have none; repeated rows are reported as often as
    they occur. Notices need at least two words.
    """
    notices = known_notices() if notices is None else notices

    def search(batches):
        index = NoticeIndex(notices)
        for batch in batches:
            ids, documents = (c.to_pylist() for c in batch.columns)
            found = [(ids[number], *notice) for number, *notice in index.scan(documents)]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found) if found else ([],) * 5, kinds)],
                names=["doc_id", "license", "first_word", "n_words", "containment"])

    return docs.select("doc_id", column_text().alias("text")).mapInArrow(
        search, "doc_id long, license string, first_word long, n_words long, containment double")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
