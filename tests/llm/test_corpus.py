"""Operators over tables. All rows are made up for the tests."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from sluice.llm import benchmark_leaks, exact_copies, language_id, main_text, near_copies, token_blocks, url_filter

SCHEMA = "doc_id long, text string, lang string, kept string"


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (3, 12, 60, 200)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one"}
    for i in range(5, 45):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_near_copies(docs).collect()}
    assert found == brute_groups(texts)


def test_large_group_of_partly_linked_copies_equals_brute_force(spark):
    """A thousand changed copies of one text, of which only some pairs link."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(1000):
        words = list(base)
        for _ in range(rng.choice((2, 3, 4, 5))):
            words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
        texts.append(" ".join(words))
    ids = {}
    sets = [np.array(sorted(ids.setdefault(tuple(t.split()[j:j + 5]), len(ids)) for j in range(146))) for t in texts]
    member = np.zeros((len(sets), len(ids)), dtype=np.float32)
    for row, found in zip(member, sets):
        row[found] = 1
    both, sizes = member @ member.T, member.sum(axis=1)
    linked = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before, group = group, np.where(linked, group, len(sets)).min(axis=1)
    assert 0.01 < linked.mean() < 0.9 and 10 < len(set(group)) < 900
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_near_copies(docs).collect()}
    assert found == dict(enumerate(group.tolist()))


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Ab", None, None), (9, "aB", None, None), (5, None, None, None), (6, "", None, None), (7, "Ä", None, None),
            (8, "ä", None, None), (9, "aB", None, None), (None, "ab", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted({(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_copies.find_copies(docs).collect()}, key=str)
    assert found == sorted([(1, 9, 4), (9, 9, 4), (None, 9, 4), (5, 6, 2), (6, 6, 2), (7, 7, 1), (8, 8, 1)], key=str)
    assert sorted(r["doc_id"] for r in exact_copies.drop_copies(docs).collect()) == [6, 7, 8, 9]


def test_token_files_hold_documents_in_order(spark, tmp_path):
    import os

    docs = spark.createDataFrame([(3, "c d", None, None), (1, None, None, None), (2, "some words", None, None)], SCHEMA)
    path = str(tmp_path / "files")
    token_blocks.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE), path)
    rows = sorted(tuple(r) for r in token_blocks.read_token_files(spark, path).select("doc_id", "start", "n_tokens").collect())
    assert rows == [(1, 0, 1), (2, 1, 3), (3, 4, 3)]


def test_languages_on_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = language_id.document_languages(spark, tables_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert rows and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_main_text_needs_no_article_element(spark, tables_dir):
    pages = [r["html"] for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect() if r["html"]]
    plain = [re.sub(r"(</?)(article|main)\b", r"\1div", page) for page in pages]
    assert plain != pages and [main_text.main_text(p) for p in plain] == [main_text.main_text(p) for p in pages]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_empty_and_odd_tables(spark, tables_dir, stage):
    # One row lacks everything; one is repeated; one has no letters.
    rows = [(None, None, None, None), (2, "one two three four five six", "en", "x"), (2, "one two three four five six", "en", "x"),
            (3, "123 !", None, None)]
    for data in ([], rows):
        assert stage[1](spark, spark.createDataFrame(data, SCHEMA), tables_dir).count() <= len(data)


@pytest.mark.parametrize("lang", [None, "und"])
def test_unlabelled_documents_stay(spark, tables_dir, lang):
    rows = [(1, "one two three", lang, "x"), (2, "123 !", lang, "x"), (3, None, lang, "x"), (4, "vier fünf", lang, "x")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), tables_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_rules_and_vocabulary(spark):
    pages = spark.createDataFrame([(1, "http://www.example.com/en/1"), (2, "http://a.example.com/en/1"), (3, "http://x.org/casino"),
                                   (4, "http://x.org/casinos"), (5, None), (6, "http://cheap-pills.org/")], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: (None, "block"),
                     4: (None, "allow"), 5: (None, "allow"), 6: (None, "block")}


def test_leaks_without_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c", None, None)], SCHEMA)
    assert benchmark_leaks.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
