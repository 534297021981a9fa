"""Tokenization, sharding, test items, quality, personal data, secrets and digests."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from quotematch.llm import contamination, digests, personal_data, pieces, quality, secret_scan, shards

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer model")
def test_pieces_equal_the_library(docs, texts, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    found = pieces.encode_pieces(docs, MODEL)
    assert found.columns == [*docs.columns, "piece_ids", "decoded"]
    for row in found.collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.piece_ids, row.decoded) == (ids, library.decode(ids))
    assert pieces.encode_pieces(no_docs, MODEL).count() == 0


def test_shards_are_gapless_and_growth_takes_rows_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_NUMBERED_TOGETHER", 20)
    tree = shards.even_tree(12)
    docs = spark.range(3000).withColumnRenamed("id", "doc_id").union(spark.sql("select null union all select 7"))
    rows = shards.assign_shards(docs, tree).withColumn("grown", shards.choose_shard(shards.grown_tree(tree), F.col("doc_id"))).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.grown in (row.shard, 12)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == 3002 and len(slots) == 12 and max(map(len, slots.values())) < 350
    assert 130 < sum(row.grown == 12 for row in rows) < 340
    assert shards.assign_shards(docs.where("false"), tree).count() == 0


def test_weights_draw_rows_in_proportion(spark):
    tree = [shards.Shard(0, 0, 0, 3.0), shards.Shard(0, 0, 1), shards.Shard(1, 1, 2)]
    counts = dict(spark.range(5000).groupBy(shards.choose_shard(tree, F.col("id"))).count().collect())
    assert 2800 < counts[0] < 3200 and 850 < counts[1] < 1150


def test_test_items_are_found_whole_and_only_then(docs, spark, texts):
    item = "What colour has the sky over the old harbour at noon in May? It is a pale and cloudless blue."
    answer_only = "Who wrote it and when and where was it first sung aloud? It is a pale and cloudless blue."
    more = spark.createDataFrame([(100, texts[9] + " " + item.upper() + " " + texts[12]), (101, "It is a pale and cloudless blue.")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, answer_only), (3, None), (4, "")], "item_id long, text string")
    corpus = docs.select("doc_id", "text").union(more)
    found = contamination.find_test_items(corpus, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 1)]
    kept = contamination.drop_contaminated(corpus, items)
    assert kept.count() == corpus.count() - 1
    assert contamination.find_test_items(corpus, items.where("false")).count() == 0


def test_scores_do_not_depend_on_the_grouping_of_items(spark, monkeypatch):
    # Made-up items; each is in the document word by word.
    texts = [f"Which of the {n} old boats is the {n} one here{' by the long grey pier' * n}? The {n}th is it." for n in range(9)]
    items = spark.createDataFrame([*enumerate(texts), (9, ""), (10, None)], "item_id long, text string")
    corpus = spark.createDataFrame([(1, " ".join(texts)), (2, texts[3])], "doc_id long, text string")

    def scores() -> dict[tuple[int, int], float]:
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in contamination.find_test_items(corpus, items).collect()}

    together = scores()
    monkeypatch.setattr(contamination, "PASS_ITEMS", 3)
    assert len(together) >= 10 and scores() == together


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {r.doc_id for r in quality.keep_good(docs, labels.where("doc_id % 4 > 0")).collect()}
    held_out = labels.where("doc_id % 4 = 0").collect()
    right = sum((r.doc_id in kept) == (r.quality == 1 and r.toxic == 0) for r in held_out)
    assert right / len(held_out) > 0.85
    assert quality.keep_good(docs.where("false"), labels).count() == 0


def test_quality_learns_rare_words_and_word_families():
    # Made-up words: "blorf" is abuse in 6 of 4,000 texts, and so is "grumpf" with ever new endings in 60.
    rng = random.Random(3)

    def text(*more: str) -> str:
        return " ".join([*("".join(rng.choices("aeioulnrst", k=rng.randint(2, 4))) for _ in range(60)), *more])

    def abuse() -> list[str]:
        return ["grumpf" + "".join(rng.choices("aeioulnrst", k=5)) for _ in range(3)]

    def places(words: str) -> np.ndarray:
        return np.array(sorted({quality.place(f) for f in quality.features(words)}))

    texts = [text("blorf") for _ in range(6)] + [text(*abuse()) for _ in range(60)] + [text() for _ in range(3934)]
    model = quality.fit([places(t) for t in texts], np.array([1] * 66 + [2] * 3934))

    def best_chance(words: str) -> float:
        return model.reach(np.array([model.weights[places(words)].sum()]))[0, -1]

    assert sum(best_chance(text(*abuse())) < 0.5 for _ in range(20)) >= 18
    assert model.weights[quality.place("blorf")] < -1
    assert all(best_chance(text()) > 0.5 for _ in range(20))


def test_personal_data(spark):
    # All made up for the test.
    text = "é🙂 a.b@c.example call 4111-1111 1111-1111, 10.0.0.300 10.0.0.30 +1 (555) 010-0199; call me at 555-010-1999, order 555-010-1998"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "9" * 50_000 + "a" * 50_000)], "doc_id long, text string")
    rows = {(r.doc_id, len(r.personal_data)): r.personal_data for r in personal_data.find_personal_data(docs).collect()}
    found = {(s.kind, text[s.start:s.end]) for s in rows[1, max(n for i, n in rows if i == 1)]}
    assert {("email", "a.b@c.example"), ("card", "4111-1111 1111-1111"), ("ip", "10.0.0.30"), ("phone", "+1 (555) 010-0199")} <= found
    assert ("local_phone", "555-010-1999") in found and ("local_phone", "555-010-1998") not in found
    assert (2, 0) in rows and (3, 0) in rows


def test_all_numbers_of_a_list_are_personal_data(spark):
    # Made up for the test.
    texts = ["call 415-555-1234 or 415-555-9876, 415-555-2345 and 415-555-8765", "order 415-555-1234 or 415-555-9876",
             "call 415-555-1234 order 415-555-9876"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.start for s in r.personal_data if s.kind == "local_phone"] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [5, 21, 35, 52], 1: [], 2: [5]}


def test_personal_data_of_a_text_with_very_many_matches(spark):
    count = 50_000
    docs = spark.createDataFrame([(1, " ".join(["10.0.0.30"] * count))], "doc_id long, text string")
    (row,) = personal_data.find_personal_data(docs).collect()
    assert [(s.start, s.end) for s in row.personal_data] == [(10 * i, 10 * i + 9) for i in range(count)]


def test_secrets(docs, texts, no_docs):
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    assert {i for i, s in found.items() if s} == {42}
    secret = found[42][0]
    assert secret.kind == "assign" and texts[42][secret.start:secret.end].startswith("api_key = ")
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_guess_cost_knows_words_dates_repeats_and_walks():
    # Made-up passwords.
    cheap = ["password1999", "Dragon2024-05-01", "aaaaaaaaaaaa", "qwertyuiop", "xyzxyzxyzxyz"]
    assert all(secret_scan.guess_cost(value) < secret_scan.LEAST_GUESSES for value in cheap)
    assert secret_scan.guess_cost("k7#Vq9!zR2mX") == 12
    login = "login: k7#Vq9!zR2mX and login: password1999"
    assert [(kind, start, end) for kind, start, end, _ in secret_scan.secrets(login)] == [("password", 7, 19)]


def test_secret_scan_takes_time_in_proportion_to_the_text():
    # Made-up credentials.
    count = 10_000
    lines = "".join(f"token=abcdefgh{i} login: k7#Vq{i}!zR2mX\n" for i in range(count))
    for text, secrets in ((lines, 2 * count), ("secret=" + "z" * 100_000, 1), ("login" + " " * 100_000 + "\n", 0)):
        start = time.process_time()
        assert len(secret_scan.secrets(text)) == secrets
        assert time.process_time() - start < 30


@pytest.mark.parametrize("before", ["password: ", "secret=", "the password is ", "DB_PASSWORD='", 'api_key": "', "login password: "])
def test_passwords_with_symbols_are_found_after_plain_credential_words(before):
    value = "k7#Vq9!zR2mX"  # made up for the test
    found = secret_scan.secrets(f"{before}{value} and more")
    assert [(kind, start, end) for kind, start, end, _ in found] == [("password", len(before), len(before) + len(value))]


def test_plain_text_after_credential_words_is_no_secret():
    # Made up for the test.
    for text in ("The secret is understanding.", "token distribution, secret relationships", '{"token":"abc","next":"elsewhere"}'):
        assert secret_scan.secrets(text) == []


def test_digests_and_the_next_document(docs, texts, monkeypatch, no_docs):
    monkeypatch.setattr(digests, "ROWS_IN_PART", 5)
    rows = digests.with_next(docs.drop("fingerprint"), ["text"]).collect()
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    assert {r.doc_id: r.next_text for r in rows} == {i: texts[j] for i, j in following.items()}
    assert digests.with_next(no_docs, ["text"]).count() == 0
    long = texts[10]
    marks = docs.sparkSession.createDataFrame(
        [(digests.digest(long), digests.digest(other)) for other in (long, long[:-40], texts[4])], "a string, b string")
    same, near, far = (r[0] for r in marks.select(digests.likeness("a", "b")).collect())
    assert same == 1 > near > far >= 0
    assert all(re.fullmatch("[0-9a-f]{130}", digests.digest(text or "")) for text in texts.values())
