"""Secrets in texts: keys and tokens by their form, passwords by what guessing them would cost.

Assigned secrets, access keys and long hexadecimal strings are found by pattern.  Other values
after words that announce a credential ("password: ...", "the passphrase is ...") are secrets
only if they are hard to guess.  For that the value is cut into words, dates,
repeats, keyboard walks and plain characters, and dynamic programming finds the cut that an
attacker would guess first.
"""

from __future__ import annotations

import math
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, spans_text, text_or_empty

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# The words of ASSIGNED are common in plain prose, so a separator or "is" must follow them, and
# a plain word after "is" is prose too.  A value in quotes ends where its quotes do.
ANNOUNCED = re.compile(
    r"""(?:\b(?:pwd|pass|passphrase|passcode|login|credentials?|auth|private_key)\b["']?(?:\x20+is)?\x20*+[:=]?
        |(?:password|passwd|secret|token|api_?key)["']?
         (?:(?:\x20+is)?\x20*[:=]|\x20+is\x20(?!\x20*(?-i:[A-Z]?[a-z]+)[^\w\s]*(?:\s|$))))
        \x20*["']?+(?!\w*(?:password|passwd|secret|token|api_?key)["']?(?:\x20+is\x20|\x20*[:=]))
        ((?<=")[!#-~]{6,}|(?<=')[!-&(-~]{6,}|(?<!["'])[!-~]{6,})""",
    re.IGNORECASE | re.ASCII | re.VERBOSE)
KINDS = ("assign", "access", "hex")
# Guesses (as a power of ten) from which a value counts as a secret, not as ordinary text.
LEAST_GUESSES = 9.0

# Common parts of passwords, the most common first.
WORDS = """password love admin welcome monkey dragon master hello login sunshine princess shadow football baseball
superman batman michael jordan charlie summer winter spring autumn secret qwerty letmein trustno starwars freedom
whatever computer internet flower cheese pepper ginger cookie banana orange purple yellow silver golden diamond
soccer hockey tiger eagle falcon phoenix mustang ferrari london paris berlin madrid changeme default example test
user guest root server database company office manager please thank the this that with from your have and for you""".split()
RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = max(map(len, WORDS))
LEET = str.maketrans("4301$57", "aeolsst")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
WALKS = [walk for row in (*KEY_ROWS, ALPHABET) for walk in (row, row[::-1])]
# The rest of each walk from each of its characters on.
WALKS_FROM = {char: [walk[walk.index(char):] for walk in WALKS if char in walk] for char in set("".join(WALKS))}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]?\d[-/.]?[0-3]?\d)?|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d")


def guess_cost(value: str) -> float:
    """Power of ten of the guesses needed by the cheapest cut of ``value``.

    The time grows in proportion to the length of ``value``.
    """
    lower = value.lower()
    plain = lower.translate(LEET)
    best = [0.0] + [math.inf] * len(value)
    run_end = 0  # of the run of one character that holds the present place
    for i in range(len(value)):
        def reach(end: int, cost: float, start: int = i) -> None:
            best[end] = min(best[end], best[start] + cost)

        reach(i + 1, 1.0)  # a plain character: ten guesses
        for j in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            if rank := RANKS.get(plain[i:j]):
                changed = (value[i:j] != lower[i:j]) + (plain[i:j] != lower[i:j])
                reach(j, math.log10(1 + rank) + 0.5 * changed + 0.3)
        if date := DATE.match(value, i):
            reach(date.end(), 2.1 if date.end() - i == 4 else 4.6)
        if i == run_end:
            while run_end < len(value) and value[run_end] == value[i]:
                run_end += 1
        if run_end - i >= 3:
            reach(run_end, 1.0 + math.log10(run_end - i))
        for width in (2, 3, 4):  # a part said again
            if value[i - width:i] == value[i:i + width] and i >= width:
                reach(i + width, 0.5)
        for walk in WALKS_FROM.get(lower[i], ()):
            if lower.startswith(walk[:3], i) and len(walk) >= 3:
                steps = len(os.path.commonprefix((walk, lower[i:i + len(walk)])))
                reach(i + steps, 1.5 + math.log10(steps))
    return best[-1]


def secrets(text: str) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end and guess cost of each secret, by start and then kind; positions count
    characters.  Values found by pattern alone have no cost."""
    found = [("assign", *m.span(), guess_cost(m[2])) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    passed = furthest = 0  # spans that start before the present value ends, and where the last of them ends
    for m in ANNOUNCED.finditer(text):
        start, end = m.span(1)
        while passed < len(taken) and taken[passed][0] < end:
            furthest = max(furthest, taken[passed][1])
            passed += 1
        if furthest <= start and (cost := guess_cost(m[1])) >= LEAST_GUESSES:
            found.append(("password", start, end, cost))
    order = (*KINDS, "password")
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end, guesses), ordered by start.

    Whole texts are searched; null and empty texts have none.  A column named ``secrets`` is
    replaced.
    """
    kind = "array<struct<kind:string,start:int,end:int,guesses:double>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())]))
    names = ("kind", "start", "end", "guesses")

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(([dict(zip(names, s, strict=True)) for s in secrets(t.as_py())] for t in texts), arrow)

    return docs.withColumn("secrets", search(text_or_empty(text)))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_documents(spark, root))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(spans_text(F.filter("secrets", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        spans_text("secrets").alias("spans"),
    )
