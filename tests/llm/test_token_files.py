"""Token ids written to files and read back, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotematch.llm.id_codec import BLOCK_IDS, Shares, decode_ids, encode_ids
from quotematch.llm.token_files import read_token_files, write_token_files
from quotematch.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 5000, [70_000, 3] * 40, list(range(BLOCK_IDS + 1)),
    random.Random(1).choices(range(49_408), k=3 * BLOCK_IDS), random.Random(2).choices([1, 2, 3, 900], [9, 3, 1, 1], k=BLOCK_IDS)])
def test_ids_survive_the_codec(ids):
    ids = np.array(ids, np.int64)
    shares = Shares(np.bincount(ids))
    assert (decode_ids(encode_ids(ids, shares), len(ids), shares) == ids).all()


def test_repeated_ids_shrink_and_damage_is_noticed():
    ids = np.array(random.Random(3).choices(range(1000), k=500) * 8)
    shares = Shares(np.bincount(ids))
    blocks = encode_ids(ids, shares)
    assert sum(map(len, blocks)) < len(ids)  # ten bits each without the guesses
    blocks[0] = blocks[0][:-1] + bytes([blocks[0][-1] ^ 1])
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(blocks, len(ids), shares)


def test_files_hold_the_librarys_ids_in_order(spark, docs, texts):
    odd = ["A.B, c... d,.e", "ΑΣ Σ. İx", "it's <|endoftext|> x<|ENDOFTEXT|>", "1.5, (3) é ﬁ", "a\tb　c"]
    texts = texts | {100 + i: text for i, text in enumerate(odd)}
    rows = spark.createDataFrame([(100 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    path = work_dir(spark, "token-files-test")
    write_token_files(docs.select("doc_id", "text").unionAll(rows), TOKENIZER, 2, path)
    found = {row.doc_id: (row.start, zlib.crc32(row.ids), row.ids) for row in read_token_files(spark, path).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[doc_id][0] == start, doc_id
        assert found[doc_id][2] == ids.tobytes(), doc_id
        start += len(ids)
    assert len(found) == len(texts)


def test_no_and_repeated_documents(spark, no_docs):
    path = work_dir(spark, "token-files-test")
    write_token_files(no_docs, TOKENIZER, 2, path)
    assert read_token_files(spark, path).count() == 0
    path = work_dir(spark, "token-files-test")
    write_token_files(spark.createDataFrame([(None, "x"), (3, "same"), (3, "same"), (3, None)], "doc_id long, text string"), TOKENIZER, 2, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 3, 3]
    assert sorted(len(r.ids) // 4 for r in rows) == [1, 2, 2, 2]
