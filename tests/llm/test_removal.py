"""Passage, line and near-duplicate removal against brute-force versions."""

from collections import defaultdict

import xxhash
from quotematch.llm import near_duplicates, repeated_lines, repeated_passages
from quotematch.operators.components import connected_components

BLANKS = " \t\n\x0b\x0c\r"


def test_passages_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        starts = range(len(data) - 49)
        gone = {i for s in starts if data[s:s + 50] in seen for i in range(s, s + 50)}
        seen.update(data[s:s + 50] for s in starts)
        runs = sum(i - 1 not in gone for i in gone)
        expected[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone), len(gone), runs
    found = repeated_passages.drop_repeated_passages(docs)
    assert {"fingerprint", "n_lines"} < set(found.columns)
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 1000


def test_lines_equal_brute_force(docs, texts):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).encode().lower()].add(doc_id)
    expected = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(BLANKS).encode().lower()
            shared = len(key.decode()) >= 20 and len(holders[key]) >= 3
            if not shared or max(holders[key]) == doc_id:
                kept.append(line)
        expected[doc_id] = "\n".join(kept), len(lines), len(lines) - len(kept)
    found = repeated_lines.drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected
    assert sum(dropped for _, _, dropped in expected.values()) > 5


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(part, seed=42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 3)  # crowded blocks are dealt out in tiles
    prints = {doc_id: simhash(text or "") for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.node != r.component} == {
        **{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 150)}}


def test_repeated_ids_and_missing_ids(spark):
    line = "this line is long enough to count"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)], "doc_id long, text string")
    lines = repeated_lines.drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id or -1, r.n_dropped) for r in lines) == [(-1, 1), (1, 1), (1, 1), (2, 0)]
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in groups) == [(-1, -1), (1, 1), (1, 1), (2, 1)]


def test_empty_tables(no_docs):
    assert repeated_passages.drop_repeated_passages(no_docs).count() == 0
    assert repeated_lines.drop_repeated_lines(no_docs).count() == 0
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
