"""Links between the tokens of two tokenizers, against a byte-by-byte version."""

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotematch.llm.tokenizer_links import link_tokens

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = ["a  b", "  lead", "trail ", "x\n\ny", "tab\tz", "it's 3.5, ok... yes", "foo .bar", "▁x", "a\x00b c", "<|endoftext|> hi", "\n",
       ".start", "é,ü.", "ª º", "a b", "　", ". .", "a\n.b", "a \n b", "same, same, same", "same, same, same"]


def expected(texts: dict) -> dict:
    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B_PATH)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in plain} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in plain)}
    links, out, documents = {}, {}, Counter()
    for key, text in texts.items():
        whole = f" {text}".encode()
        found = a.encode(f" {text or ''}", add_special_tokens=False)
        ids_a, ids_b = found.ids, b.encode(text or "")
        bytes_a = [bytes(map(byte_of.__getitem__, token)) for token in found.tokens]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out[key] = [0] * 6 + [""]
            continue
        over_a = [i for i, piece in enumerate(bytes_a) for _ in piece]
        over_b = [i for i, piece in enumerate(bytes_b) for _ in piece]
        links[key] = [(ids_a[i], ids_b[j]) for i, j in sorted(set(zip(over_a, over_b, strict=True)))]
        documents.update(set(links[key]))
        groups, start = [], 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (over_a[at] != over_a[at - 1] and over_b[at] != over_b[at - 1]):
                groups.append("|".join(",".join(str(ids[i]) for i in sorted(set(over[start:at]))) for ids, over in ((ids_a, over_a), (ids_b, over_b))))
                start = at
        out[key] = [len(ids_a), len(ids_b), len(groups), len(links[key]), 0, 0, hashlib.sha256(";".join(groups).encode()).hexdigest()]
    most = defaultdict(int)
    for (i, _), count in documents.items():
        most[i] = max(most[i], count)
    for key, found in links.items():
        out[key][4:6] = sum(documents[link] == most[link[0]] for link in found), sum(documents[link] for link in found)
    return out


def test_links_equal_a_byte_by_byte_version(spark, docs, texts):
    texts = texts | {100 + i: text for i, text in enumerate(ODD)}
    rows = spark.createDataFrame([(100 + i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    found = link_tokens(docs.select("doc_id", "text").unionAll(rows), A_PATH, B_PATH).collect()
    assert {row.doc_id: [row[c] for c in COLUMNS] for row in found} == expected(texts)
    assert len(found) == len(texts)


def test_no_documents(no_docs):
    assert link_tokens(no_docs, A_PATH, B_PATH).count() == 0
