"""Field splitting, unquoting and glob matching, checked against Python."""

import fnmatch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.glob import glob_to_regex
from sluice.functions.text import record_fields, split_fields


def python_split(line: str, delim: str) -> list[str]:
    """Reference splitter: a quote opens a field only at its start and closes
    it only before a delimiter or the line's end."""
    out, at = [], 0
    while True:
        end = line.find(delim, at)
        end = len(line) if end < 0 else end
        if line[at:at + 1] == '"':
            i = at + 1
            while i < len(line):
                if line[i] != '"':
                    i += 1
                elif line[i + 1:i + 2] == '"':
                    i += 2
                else:
                    break
            if i >= len(line):
                end = len(line)
            elif i + 1 == len(line) or line[i + 1] == delim:
                end = i + 1
        out.append(line[at:end])
        if end >= len(line):
            return out
        at = end + 1


def test_split_examples(spark):
    rows = [('a|"b|c"|d', ["a", '"b|c"', "d"]), ('a|b|"c d', ["a", "b", '"c d']),
            ('x|"y""z"|w', ["x", '"y""z"', "w"]), ("plain|row||", ["plain", "row", "", ""]),
            ('c"|5|x', ['c"', "5", "x"]), ('5" pipe|z', ['5" pipe', "z"]), ("", [""])]
    df = spark.createDataFrame([(r,) for r, _ in rows], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.lit("|"))).collect()]
    assert got == [e for _, e in rows]


def test_split_long_lines(spark):
    lines = ["|".join(['"a|b"'] * 20_000), '"' + "x|" * 100_000 + '"|y']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(F.size(split_fields(F.col("line"), F.lit("|")))).collect()]
    assert got == [20_000, 2]


def test_unquote(spark):
    df = spark.createDataFrame([('a,"b,c","say ""hi""",""',)], "line string")
    got = df.select(record_fields(F.col("line"), F.lit(","))).first()[0]
    assert got == ["a", "b,c", 'say "hi"', ""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab"|;, ', max_size=12), min_size=1, max_size=8))
def test_split_matches_state_machine(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.lit("|"))).collect()]
    assert got == [python_split(x, "|") for x in lines]


NAMES = ["customers_1.csv", "CUSTOMERS_2.CSV", "xcustomers_1.csv", "customers_1.csv.bak",
         "a[6].csv", "data 2024.json", "q?.txt", "-x.csv", "b.csv", "]", "[", "a\nb"]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="ab*?[]!-.x", max_size=8))
def test_glob_matches_fnmatch(spark, pattern):
    regex = glob_to_regex(pattern.lower())
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = [r[0] for r in df.select(F.lower("name").rlike(regex)).collect()]
    want = [fnmatch.fnmatchcase(n.lower(), pattern.lower()) for n in NAMES]
    assert got == want
