"""Judge web addresses by host rules and a weighted vocabulary.

Rules decide first; the longest rule that fits wins. Where no rule fits, one
Aho-Corasick pass finds vocabulary terms in the address. A term counts only
where it stands as a whole word. Each distinct term adds its weight once, so
one strict term, or several different soft terms, reaches the limit.
"""

from __future__ import annotations

import functools

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.batches import map_columns

LIMIT = 2
# Terms that mark an address as unwanted on their own.
STRICT = ("casino", "porn", "porno", "xxx", "viagra", "cialis", "escort", "escorts", "hentai", "spam", "warez",
          "malware", "phishing", "jackpot", "nudes")
# Terms that are common on unwanted sites but also appear elsewhere.
SOFT = ("free", "bet", "bets", "betting", "win", "cheap", "pills", "pharmacy", "loan", "loans", "poker", "slots",
        "dating", "adult", "sex", "cams", "ads", "adserver", "track", "tracker", "tracking", "click", "popunder",
        "farm", "torrent", "crack", "keygen", "bonus", "replica", "discount", "payday", "hot", "girls")
VOCABULARY = {**{t: 1 for t in SOFT}, **{t: LIMIT for t in STRICT}}
# (host, path prefix, verdict) of the site policy.
SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in (rest.find("?"), rest.find("#")) if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule for this host or a parent domain, and its verdict."""
    best = (None, None)
    while host:
        for prefix, verdict in rules.get(host, ()):
            if path.startswith(prefix) and (best[0] is None or len(host + prefix) > len(best[0])):
                best = (host + prefix, verdict)
        host = host.partition(".")[2]
    return best


def term_hits(url: str, automaton) -> dict[str, int]:
    """Distinct vocabulary terms that stand as whole words, with weights."""
    text = url.translate(_LOWER)
    hits = {}
    for end, (term, weight) in automaton.iter(text):
        start = end - len(term) + 1
        if (start == 0 or not text[start - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
            hits[term] = weight
    return hits


def judge_urls(pages: DataFrame, rules=SITE_RULES, vocabulary: dict[str, int] | None = None,
               limit: int = LIMIT) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, terms.

    A NULL address has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged alike and stay repeated; an empty table gives an
    empty result.
    """
    vocabulary = VOCABULARY if vocabulary is None else vocabulary

    def make():
        by_host: dict[str, list[tuple[str, str]]] = {}
        for host, prefix, verdict in rules:
            by_host.setdefault(host, []).append((prefix, verdict))
        automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()

        @functools.lru_cache(maxsize=100_000)
        def judge(url):
            host, path = split_url(url)
            rule, verdict = fitting_rule(host, path, by_host)
            hits = term_hits(url, automaton) if url and vocabulary else {}
            verdict = verdict or ("block" if sum(hits.values()) >= limit else "allow")
            return host, path, rule, verdict, sorted(hits)

        return lambda ids, urls: (ids, *zip(*map(judge, urls))) if ids else ([],) * 6

    return map_columns(pages, ["page_id", "url"],
                       "page_id long, host string, path string, rule string, verdict string, terms array<string>", make)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page under the site rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
