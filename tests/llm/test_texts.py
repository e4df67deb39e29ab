"""Operators that work on one text at a time. All texts, names, numbers and
addresses here are made up for the tests."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import benchmark_leaks, byte_bpe, language_id, license_scan, main_text, personal_data, token_blocks, url_filter
from sluice.llm.pieces import SPLIT_PATTERN, ChunkMemo, WordTable


@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE), "rb") as f:
        return byte_bpe.ByteBpe(byte_bpe.read_ranks(f.read()))


def test_bpe_equals_the_reference_library(bpe):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    memo, rng = ChunkMemo(bpe.encode), random.Random(3)
    texts = ["", " ", "a" * 5000, "it's  two\n\n spaces ", "straße 漢字 🙂 naïve\x85\xa0x"]
    texts += ["".join(rng.choice("ab é\n\t .1'sß漢🙂thing") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    for text in texts:
        ids = memo.encode_text(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert b"".join(bpe.token[i] for i in ids).decode() == text


def random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    texts = ["", " ", "a" * 5000, "it's  two\n\n spaces ", "x\u3000  y\u2009 z\x85\n", "", "\nno 'start' it's,'s", "end \xa0"]
    return texts + ["".join(rng.choice("ab é\n\t\r\x0b .,1'sß漢🙂\x85\xa0\u2003\u3000\x1c\x00thing…٣\u0301") for _ in range(rng.randint(0, 60)))
                    for _ in range(n)]


def test_texts_encoded_together_equal_the_reference_library(bpe):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = random_texts(20_000) + ["long text's, " * 100_000]
    assert [ids.tolist() for ids in bpe.encode_texts(texts)] == [library.encode_ordinary(t) for t in texts]


def test_token_files_hold_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = token_blocks.WordEncoder(f.read())
    texts = random_texts(20_000)
    assert [ids.tolist() for ids in encoder.encode_texts(texts)] == [encoder.ids(t) for t in texts]


def test_a_word_is_encoded_once_whatever_marks_stand_around_it(bpe, monkeypatch):
    encoded = []
    table = WordTable(bpe.chunks, lambda words: [encoded.append(w) or bpe.encode(w) for w in words])
    text = " ".join(f" {word}{mark}" for word in ("one", "two", "three") for mark in ("", ".", ",", "!", ")\n", "?"))
    for _ in range(3):
        assert [ids.tolist() for ids in table.encode_texts([text])] == [bpe.chunks.encode_text(text).tolist()]
    assert len(encoded) == len(set(encoded)) < 18
    # A full table begins anew.
    monkeypatch.setattr("sluice.llm.pieces.TABLE_WORDS", table.n)
    assert [ids.tolist() for ids in table.encode_texts([text])] == [bpe.chunks.encode_text(text).tolist()]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_token_blocks_round_trip(values):
    packed = token_blocks.pack(np.array(values, dtype=np.uint64))
    assert token_blocks.unpack(*packed, len(values)).tolist() == values


def test_plain_and_disguised_personal_data():
    def found(text):
        plain = personal_data.plain_spans(text)
        return [(k, text[a:b]) for k, a, b in plain], [(k, text[a:b]) for k, a, b in personal_data.disguised_spans(text, plain)]

    assert found("mail a.b@x.example.org, host 10.2.3.4") == ([("email", "a.b@x.example.org"), ("ip", "10.2.3.4")], [])
    assert found("card 4539 1488 0343 6467 4539 1488 0343 6467")[0] == []  # one run of 32 digits
    assert found("card 4539 1488 0343 6467.")[0] == [("card", "4539 1488 0343 6467")]
    assert found("300.1.1.1 and +12 34")[0] == []
    assert found("jo [at] mail (dot) example dot org")[1] == [("email", "jo [at] mail (dot) example dot org")]
    assert found("+1 ２３４ 555-０１２３")[1] == [("phone", "+1 ２３４ 555-０１２３")]
    assert found("we met at noon, one or two of us")[1] == []
    for kind, disguised in (("email", "jane [at] example.org"), ("phone", "plus 44 20 7946 0958"), ("phone", "+44 20 seven nine 46 0958"),
                            ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "10.one two.0.four")):
        assert found(f"reach {disguised}, or not")[1] == [(kind, disguised)]
    # The plain form is only a part of these; the first and last have a Cyrillic o.
    for part, whole in (("hn@example.com", "j\u043ehn@example.com"), ("smith@example.com", "john dot smith@example.com"),
                        ("john@example.c", "john@example.c\u043em")):
        assert found(f"mail {whole}") == ([("email", part)], [("email", whole)])
    assert found("call +44 20 7946 0958 two times, or one 4539 1488 0343 6467")[1] == []


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="ad">Buy this now</div><article><h1>Head &amp; tail</h1><p><b>First   words.<br><p>Yes.</p></article>
      <div id="comments"><article><p>A long comment by a reader of this page.</p></article></div><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "Head & tail\nFirst words.\nYes."
    # Without an article element, text in front of the longest part and short sections stay.
    words = "Words of a long paragraph that tells what happened, where and when. "
    page = f"""<body><div class="menu">{words}</div><div><h1>Title</h1><p>Lead: {words}</p><div class="text"><p>{words * 9}</p><p>{words * 9}</p>
      </div><div><p>Later: {words * 2}</p></div></div><footer>{words}</footer></body>"""
    text = main_text.main_text(page).split("\n")
    assert [line.split()[0] for line in text] == ["Title", "Lead:", "Words", "Words", "Later:"]
    assert main_text.main_text("") == main_text.main_text("<nav>only a menu</nav>") == ""


PROSE = "Words of a long paragraph that tells what happened, where and when. "
ARTICLE = f"<h1>Title</h1><p>{PROSE * 3}</p><p>Short.</p><ul><li>One</li><li>Two</li></ul><p>{PROSE * 2}</p>"
ARTICLE_TEXT = ["Title", (PROSE * 3).strip(), "Short.", "One", "Two", (PROSE * 2).strip()]


@pytest.mark.parametrize("page", [
    f"<body><form action=x><input name=a><select><option>Pick</select><label>Name</label><div>{ARTICLE}</div></form></body>",
    f"<body><div class='content-sidebar-wrap'><div>{ARTICLE}</div><div class='sidebar'>{PROSE}</div></div></body>",
    f"<body><div class='sidebar'>{ARTICLE}</div></body>",
    f"<body><nav>{PROSE}</nav><div>{ARTICLE}</div><form><p>Sign up for our letters</p></form><div>&copy; 2020 A company of ours</div></body>",
    f"<body>{ARTICLE}<h3>See also</h3><ul><li><a href=a>Another story</a></li><li><a href=b>More</a></li></ul><p>Copyright ours</p></body>",
    f"<body><header><h1>Site</h1></header><article>{ARTICLE}</article></body>",
    f"<body><div class='ad-slot'>{PROSE}</div><div id='cookie-banner'>{PROSE}</div><main>{ARTICLE}</main></body>",
], ids=["form", "layout name", "all in a sidebar", "unmarked footer", "link list", "site header", "adverts"])
def test_main_text_of_differently_built_pages(page):
    assert main_text.main_text(page).split("\n") == ARTICLE_TEXT


def test_main_text_keeps_what_stands_before_the_article():
    page = f"<body><div><h1>Title</h1><p>Lead: {PROSE}</p><article><p>{PROSE * 3}</p><p>End.</p></article></div><footer>{PROSE}</footer>"
    assert [line[:5] for line in main_text.main_text(page).split("\n")] == ["Title", "Lead:", "Words", "End."]


def test_main_text_of_deep_markup_takes_linear_time():
    start = time.process_time()
    assert main_text.main_text("<div>a word " * 50_000).count("a word") == 50_000
    assert time.process_time() - start < 20


def test_main_text_of_odd_tables(spark):
    rows = [(1, "u", None), (None, None, ""), (2, "u", "<p>Some text</p>"), (2, "u", "<p>Some text</p>")]
    schema = "page_id long, url string, html string"
    found = main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", "", 0), (None, None, "", 0)] + 2 * [(2, "u", "Some text", 9)], key=str)
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("url, expected", [
    (None, ("", "")), ("no address", ("", "")), ("HTTP://WWW.A.com?x=/b", ("www.a.com", "")),
    ("http://a.b/C/d#e?f", ("a.b", "/C/d")),
])
def test_url_parts(url, expected):
    assert url_filter.split_url(url) == expected


def test_license_and_leak_search():
    notice = "some words before. Licensed under the Apache License, Version 2.0. and after"
    assert [x[1] for x in license_scan.NoticeIndex(license_scan.NOTICES).scan(["", notice, "no notice"])] == ["apache-2.0"]
    item = [f"word{i}" for i in range(30)]
    changed = ["pre"] * 7 + [w if i % 9 else "other" for i, w in enumerate(item)] + ["post"]
    index = benchmark_leaks.SeedIndex([(5, " ".join(item)), (6, "too short"), (7, None)])
    leaks = index.leaks(["", " ".join(changed), " ".join(item[:6]), " ".join(item)])
    assert [(text, one) for text, one, *_ in leaks] == [(1, 5), (3, 5)]


def test_reworded_notices_and_full_license_texts():
    notices = license_scan.known_notices()
    index = license_scan.NoticeIndex(notices)
    for text, name in {
        "Licensed under the GNU General Public License, version 3.": "gpl-3.0", "Our code is under the GPLv2 only": "gpl-2.0",
        "# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as\n"
        "# published by the Free Software Foundation, either version 3 of\n# the License, or (at your option) any later version.": "gpl-3.0",
        "You may use this under the MIT License, see below": "mit", "Text: CC-BY-SA-4.0": "cc-by-sa-4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including": "mit",
    }.items():
        assert [x[1] for x in index.scan(["before", text, "after"])] == [name], text
    for path in license_scan.TEXTS.glob("*.txt"):
        words = path.read_text().split()
        words[len(words) // 2] = "changed"
        found = max(index.scan(["one two", "It says: " + " ".join(words), "three"]), key=lambda x: x[3])
        assert found[:3] == (1, path.stem, 2) and found[4] > 0.9
        # Halves in two documents are no whole text.
        halves = index.scan([" ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])])
        assert all(x[3] < 0.6 * len(words) for x in halves)
    assert [x[2] for x in index.scan(["MIT License MIT License"])] == [0, 2]


def test_codewords_decode_to_their_own_class():
    for n in (2, 4, 9):
        codes = language_id.codewords(n)
        assert [language_id.decode_bits(3 * c, codes).argmax() for c in codes] == list(range(n))


def test_memos_stay_small_over_many_words():
    import os

    from sluice.llm.byte_bpe import VOCABULARY_FILE, ByteBpe, read_ranks
    from sluice.llm.pieces import ChunkMemo, RecentMemo

    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        encoder = ByteBpe(read_ranks(file.read()))
    small = ByteBpe(encoder.ranks)
    small.chunks, small.pieces, small.pairs = ChunkMemo(small.encode, 50), RecentMemo(50), RecentMemo(50)
    for start in range(0, 20_000, 100):
        text = "the first word " + " ".join(f"w{n:x}, often" for n in range(start, start + 100))
        assert small.chunks.encode_text(text).tolist() == encoder.chunks.encode_text(text).tolist()
        assert "often" in small.chunks or "often" in small.chunks.older
    for memo in (small.chunks, small.pieces, small.pairs):
        assert len(memo) <= 50 and len(memo.older) <= 50


@pytest.mark.parametrize("n_words, changed", [(9, 1), (13, 2), (20, 4), (30, 6), (60, 12)])
def test_leaks_with_changed_words_are_found(n_words, changed):
    rng = random.Random(n_words)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))) for i in range(200)]
    index, texts = benchmark_leaks.SeedIndex(items), []
    for _, item in items:
        words = item.split()
        for k in rng.sample(range(n_words), changed):
            words[k] = "other"
        texts.append(" ".join([*(f"w{rng.randrange(5000)}" for _ in range(50)), *words, *(f"w{rng.randrange(5000)}" for _ in range(50))]))
    found = {(text, item) for text, item, *_ in index.leaks(texts)}
    recall = len(found & {(i, i) for i in range(200)}) / 200
    assert recall >= 0.9 and all(text == item for text, item in found), recall
