"""Fingerprints from closed syncmers. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from sluice.llm import fingerprints as fp

def text_of(rng, n):
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


def test_anchors_are_windows_with_the_lowest_pair_at_an_end(spark):
    words = text_of(random.Random(1), 300).split()
    framed = [""] * fp.EDGE + words + [""] * fp.EDGE
    pairs = spark.createDataFrame(list(zip(range(len(framed)), framed, framed[1:])), "i int, a string, b string")
    order = [(1 << 31) - 1 if not r["a"] and not r["b"] else r["h"]
             for r in pairs.select("a", "b", F.hash("a", "b").alias("h"), "i").orderBy("i").collect()]
    expected = []
    for i in range(len(framed) - fp.WINDOW + 1):
        inner = order[i:i + fp.WINDOW - 1]
        if min(inner) in (inner[0], inner[-1]):
            expected.append(i - fp.EDGE)
    text = spark.createDataFrame([(" \n".join(words),)], "text string")
    found = text.select(fp.anchors(F.col("text")).alias("found")).first()["found"]
    assert [a["at"] for a in found] == expected


def test_equal_and_edited_texts(spark):
    rng = random.Random(3)
    words = text_of(rng, 600).split()
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, "  ".join(words[:400] + text_of(rng, 200).split())),
            (3, text_of(rng, 600)), (4, None), (5, " \n"), (None, "日本語のテキスト"), (6, "word " * 50_000)]
    docs = spark.createDataFrame([(*r, "kept apart") for r in rows], "doc_id long, text string, anchors string")
    found = fp.fingerprint_texts(docs)
    assert [r["n_chars"] for r in found.orderBy("doc_id").collect()] == [8, *[len(t or "") for _, t in rows[:6]], 250_000]
    prints = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert len({r["fingerprint"] for r in found.where("doc_id = 1").collect()}) == 1
    assert prints[4] == prints[5] == "" != prints[None]
    pairs = [(prints[a], prints[b]) for a, b in [(1, 1), (1, 2), (1, 3), (4, 5), (4, 1)]]
    near = spark.createDataFrame(pairs, "a string, b string").select(fp.likeness(F.col("a"), F.col("b")).alias("near"))
    same, edited, other, blank, unlike = [r["near"] for r in near.collect()]
    assert same == blank == 1 and unlike == 0 and other < 0.05 and abs(edited - 2 / 3) < 0.1
    assert fp.fingerprint_texts(docs.limit(0)).isEmpty()
