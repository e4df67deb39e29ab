"""Collocations against a count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from sluice.llm import phrases
from sluice.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, code string"


def brute_collocations(rows, top, least=100):
    totals, counts, found = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= f[p[i:i + size]]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return found


def test_collocations_equal_brute_force(spark):
    rng = random.Random(8)
    common, rows = ["the", "The", "of", "Ä", "ä", "new", "york", "city", "\x00", "日本"], []
    for i in range(120):
        words = [rng.choice(common) if rng.random() < 0.9 else f"rare{rng.randrange(900)}" for _ in range(rng.choice([0, 1, 30, 300]))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\xa0"]) for w in words)
        rows.append((rng.choice(["en", "de", None, "und"]), text + " in the course of events" * 9))
    rows += [("en", "same words again" * 5)] * 60 + [("fr", None), ("fr", ""), ("fr", "once only"), ("en", "a b " * 50_000)]
    docs = spark.createDataFrame([(1, text, lang, "x") for lang, text in rows], SCHEMA).repartition(5)
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(docs, top).collect())) == sorted(brute_collocations(rows, top))
    assert collocations(docs.limit(0)).isEmpty()


def test_tasks_do_not_each_spell_all_phrases(spark, monkeypatch):
    rng, sizes, stored = random.Random(3), [], phrases.stored

    def counted(frame, purpose):
        table = stored(frame, purpose)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(phrases, "stored", counted)
    text = " ".join(rng.choice("abcdefghij") for _ in range(400))
    docs = spark.createDataFrame([(i, text, "en", "x") for i in range(120)], SCHEMA).repartition(6)
    collocations(docs)
    words = text.split()
    assert max(sizes) <= len({tuple(words[i:i + n]) for n in range(2, 6) for i in range(401 - n)})
