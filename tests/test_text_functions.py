import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotematch.functions.text import py_strip, split_lines, trigram_similarity


def python_trigrams(s):
    words = re.findall(r"[^\W_]+", s.lower())
    grams = set()
    for w in words:
        p = "  " + w + " "
        grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


def python_similarity(a, b):
    ga, gb = python_trigrams(a), python_trigrams(b)
    if not ga or not gb:
        return 0.0
    return len(ga & gb) / len(ga | gb)


CASES = [
    ("word", "two words", 4 / 11),
    ("AB-100-X", "ab 100 x", 1.0),
    ("AB-100-X", "X-100-AB", 1.0),
    ("AB-100-X", "x 100 ab", 1.0),
    ("AB-100-X", "AB-200-X", 0.5),
    ("AB-100-X", "AB100X", 3 / 13),
    ("", "--", 0.0),
]


def test_trigram_similarity_cases(spark):
    df = spark.createDataFrame(CASES + [("a", None, None)], "a string, b string, expected double")
    rows = df.select("expected", trigram_similarity("a", "b").alias("got")).collect()
    for r in rows:
        if r.expected is None:
            assert r.got is None
        else:
            assert abs(r.got - r.expected) < 1e-12


part_numbers = st.text(alphabet="AB-1 2xyé.Z_", max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(part_numbers, part_numbers), min_size=1, max_size=20))
def test_trigram_similarity_matches_python_and_is_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", trigram_similarity("a", "b").alias("ab"), trigram_similarity("b", "a").alias("ba")).collect()
    for r in rows:
        assert r.ab == r.ba
        assert 0.0 <= r.ab <= 1.0
        assert abs(r.ab - python_similarity(r.a, r.b)) < 1e-12


def test_py_strip_and_split_lines(spark):
    # Made-up strings with the white space kinds Python's str.strip removes.
    samples = [" \t a b \n", "\x1c x\x1f", " y ", "", "keep"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(py_strip("s")).collect()]
    assert got == [s.strip() for s in samples]
    texts = ["a\r\nb\rc\nd", "x\n", "", "one two\x0bthree", "p\n\nq"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(split_lines(F.col("t"))).collect()]
    assert got == [t.splitlines() for t in texts]
