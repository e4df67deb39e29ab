"""The prefix trie of conversations. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sluice.llm.conversation_trie import NODE_COLUMNS, prefix_trie
from sluice.llm.running import list_sums, running_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_trie(conversations: dict[int, list]) -> set[tuple]:
    """Every opening with its figures, from plain prefixes of tuples."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for opening, ids in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        parents = {o[:-1] for o in members if o}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(opening))
        rows.add((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids),
                  sum(len(o) == len(opening) + 1 for o in below), sum(o not in parents for o in below),
                  sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    conversations = {i: [("user", rng.choice(["Hello", "Bonjour", ""])), *[("bot", f"answer {rng.randrange(3)}") for _ in range(rng.randrange(6))]]
                     for i in range(150)}
    conversations |= {200 + i: [("user", "Hello")] for i in range(80)}                  # many equal ones
    conversations[999] = [("user", f"turn {i}") for i in range(300)]                    # a very long one
    conversations[1000] = []
    rows = [(c, t if t else None, r, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], SCHEMA).repartition(7)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, every)
    assert found.columns == NODE_COLUMNS
    assert {tuple(r) for r in found.collect()} == brute_trie(conversations)


def test_empty_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "again", None), (1, 1, "user", "again", None)], SCHEMA)
    assert prefix_trie(turns.limit(0)).isEmpty()
    assert sorted((r["depth"], r["n_convs"]) for r in prefix_trie(turns).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_sums_over_groups_and_lists(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(-5, 1 << 60)) for i in range(3000)]
    table = spark.createDataFrame(rows, "g long, at long, v long").repartition(9)
    wrapped, sums = lambda x: (x + (1 << 63)) % (1 << 64) - (1 << 63), defaultdict(int)
    expected = {}
    for g, at, v in rows:
        expected[at] = (wrapped(sums[g]), wrapped(sums[g] + v))
        sums[g] += v
    found = running_sums(table, ["g"], ["at"], ["v"])
    assert {r["at"]: (r["before_v"], r["upto_v"]) for r in found.collect()} == expected

    order = rng.sample(range(2000), 2000)
    arcs = spark.createDataFrame(list(zip(order, order[1:] + [-1], range(2000))), "arc long, next long, v long")
    found = {r["arc"]: r["v"] for r in list_sums(arcs.withColumn("next", F.col("next")), ["v"]).collect()}
    assert found == {arc: sum(range(i, 2000)) for i, arc in enumerate(order)}
