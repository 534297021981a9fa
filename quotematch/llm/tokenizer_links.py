"""How the tokens of two tokenizers lie over each other, and which pairs belong together.

Each text is encoded by a byte-level BPE (A) and by a SentencePiece model (B).  An A token and
a B token are linked where their bytes overlap; places where both end cut the tokens into
groups.  The more documents hold a pair of linked ids, the more likely the two mean the same.

An inverted index counts the documents.  Each task cuts its documents into chunks.  For every
id pair of a chunk it keeps a compressed bitmap of the chunk's documents: the bits of the
documents are OR-merged into bytes, and only bytes that are not zero are stored.  Documents
that hold a pair more than once are marked in further bit planes, one for each binary digit of
the repetitions.  Popcounts of the bitmaps, summed over chunks, are the pairs' document counts.
Only pairs and counts move between tasks for that.  The counts then go back to the chunks,
whose postings give every document its scores.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import per_worker, read_documents, slices, stored, text_or_empty
from quotematch.llm.word_ids import Remembered

SPACE = "▁"
# Links at which a chunk is full, and the most documents in one.
CHUNK_LINKS, CHUNK_DOCS = 6_000_000, 1 << 19
# Characters of words that a task remembers.
REMEMBERED_CHARS = 2_500_000
# A link is a number: the A id, the B id, and room for the document's place in its chunk.
A_SHIFT, B_SHIFT, ID_LIMIT = 44, 24, 1 << 19
# White space that joins or ends tokens in ways that words alone do not show.
ODD_SPACE = regex.compile(r"\s\s|^\s|\s$|[^\S \n]")
# With only these characters, and no stop after a space or another stop, stops stand alone.
PLAIN_CHARACTERS = bytes(i for i in range(256) if chr(i).isalpha() and chr(i) not in "ªºµ") + b" \n.,"
STOPS_TOGETHER = ("..", ".,", ",.", ",,", " .", " ,")
# Letters, and letters with signs after them; both tokenizers keep the two apart.
PLAIN_WORD = regex.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LETTERS_AND_SIGNS = regex.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

PER_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]
CHUNK = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in PER_DOCUMENT),
    ("groups_sha256", pa.list_(pa.string())),
    ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("n_docs", pa.list_(pa.int64())),
    ("n_bytes", pa.list_(pa.int32())), ("places", pa.binary()), ("bits", pa.binary()), ("planes", pa.list_(pa.binary()))])
CHUNK_COLUMNS = (
    "chunk long, doc_ids array<long>, " + "".join(f"{c} array<long>, " for c in PER_DOCUMENT) + "groups_sha256 array<string>, "
    "a array<int>, b array<int>, n_docs array<long>, n_bytes array<int>, places binary, bits binary, planes array<binary>")


class Aligner:
    """Links the tokens of texts; ``definition`` is A's JSON text and ``model`` B's serialized bytes."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.merge = self.a.model
        self.spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.b = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.piece(i) for i in range(self.b.piece_size())]
        self.sizes = list(map(len, self.pieces))
        if max(self.a.get_vocab_size(), len(self.pieces)) > ID_LIMIT:
            raise ValueError(f"ids of {ID_LIMIT} and more have no room in a link")
        if sum(b"\n" in piece for piece in self.pieces) > 1:
            raise ValueError("a piece holds more than a line end")
        self.words = Remembered(self.word, REMEMBERED_CHARS)

    def piece(self, i: int) -> bytes:
        """The bytes that B's id stands for."""
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def word(self, word: str) -> tuple[bytes, str, int]:
        """Links, groups and token numbers of a word with the space before it, if it has one."""
        if PLAIN_WORD.fullmatch(word):
            spelled = "Ġ" + word[1:] if word[0] == " " else word
            if not word.isascii():
                spelled = self.spelled.pre_tokenize_str(word)[0][0]
            a = [(token.id, len(token.value)) for token in self.merge.tokenize(spelled)]
        else:
            parts = LETTERS_AND_SIGNS.fullmatch(word)
            if parts:
                return self.together(parts.groups())
            a = self.encode_a(word)
        # B puts a space before a text.  A line end keeps it away from a word that has none.
        return self.linked(a, self.b.encode(word[1:]) if word[0] == " " else self.b.encode("\n" + word)[2:])

    def encode_a(self, text: str) -> list[tuple[int, int]]:
        """A's ids and the number of bytes of each."""
        found = self.a.encode(text, add_special_tokens=False)
        return list(zip(found.ids, map(len, found.tokens), strict=True))

    def linked(self, a: list[tuple[int, int]], b: list[int]) -> tuple[bytes, str, int]:
        """Links as 64-bit numbers, groups as text, and the numbers of A and B tokens in one."""
        links, groups, i, j = [], [], 0, 0
        (id_a, end_a), id_b, sizes = a[0], b[0], self.sizes
        end_b = sizes[id_b]
        left, right = str(id_a), str(id_b)
        while True:
            links.append(id_a << A_SHIFT | id_b << B_SHIFT)
            ahead = end_a - end_b
            if ahead <= 0:
                i += 1
                if i == len(a):
                    break
                id_a, size = a[i]
                end_a += size
            if ahead >= 0:
                j += 1
                id_b = b[j]
                end_b += sizes[id_b]
            if ahead == 0:
                groups.append(f"{left}|{right}")
                left, right = str(id_a), str(id_b)
            elif ahead < 0:
                left += f",{id_a}"
            else:
                right += f",{id_b}"
        groups.append(f"{left}|{right}")
        return array("q", links).tobytes(), ";".join(groups), len(a) | len(b) << 32

    def text(self, text: str) -> tuple[bytes, str, int]:
        """Links, groups and token numbers of a text; nothing if a tokenizer loses bytes of it."""
        if not text:
            return b"", "", 0
        if SPACE in text or ODD_SPACE.search(text):
            a, b = self.encode_a(" " + text), self.b.encode(text)
            whole = b" " + text.encode()
            if sum(size for _, size in a) != len(whole) or b"".join(map(self.pieces.__getitem__, b)) != whole:
                return b"", "", 0
            return self.linked(a, b)
        if self.is_plain(text):
            text = text.replace(",", "\0,").replace(".", "\0.")
        elif "\0" in text:
            return self.together(regex.findall(r" [^ \n]*|\n|[^ \n]+", " " + text))
        return self.together(list(filter(None, ("\0 " + text.replace("\n", "\0\n\0").replace(" ", "\0 ")).split("\0"))))

    def together(self, words: Sequence[str]) -> tuple[bytes, str, int]:
        links, groups, tokens = zip(*self.words.all(words), strict=True)
        return b"".join(links), ";".join(groups), sum(tokens)

    @staticmethod
    def is_plain(text: str) -> bool:
        try:
            odd = text.encode("latin-1").translate(None, PLAIN_CHARACTERS)
        except UnicodeEncodeError:
            return False
        return not odd and text[0] not in ".," and not any(stops in text for stops in STOPS_TOGETHER)


def postings(links: np.ndarray) -> dict[str, object]:
    """The chunk columns that hold its id pairs and their document bitmaps.

    ``links`` also carry the place of their document.  ``places`` and ``bits`` are the bytes
    that are not zero, pair after pair, ``n_bytes`` for each; every plane has the bytes' place
    in ``bits`` (32 bits) and their bits.
    """
    links = np.sort(links)
    first = np.flatnonzero(np.diff(links, prepend=-1))
    repeats = np.diff(first, append=len(links)) - 1
    links = links[first]
    byte = links >> 3
    bit = (1 << (links & 7)).astype(np.uint8)
    starts = np.flatnonzero(np.diff(byte, prepend=-1))

    def merged(bits: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduceat(bits, starts) if len(starts) else bits

    bits = merged(bit)
    planes = []
    for k in range(int(repeats.max(initial=0)).bit_length()):
        plane = merged(bit * (repeats >> k & 1).astype(np.uint8))
        used = np.flatnonzero(plane)
        planes.append(used.astype("<u4").tobytes() + plane[used].tobytes())
    byte = byte[starts]
    pair = byte >> B_SHIFT - 3
    slots = np.flatnonzero(np.diff(pair, prepend=-1))
    pair = pair[slots]
    n_docs = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), slots) if len(slots) else np.zeros(0, np.int64)
    return {
        "a": pair >> A_SHIFT - B_SHIFT, "b": pair & (1 << A_SHIFT - B_SHIFT) - 1, "n_docs": n_docs, "n_bytes": np.diff(slots, append=len(byte)),
        "places": (byte & (1 << B_SHIFT - 3) - 1).astype("<u2").tobytes(), "bits": bits.tobytes(), "planes": planes}


def chunks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row for each chunk of documents, with their token numbers and the chunk's index."""
    with open(a_path, encoding="utf-8") as file:
        definition = file.read()
    with open(b_path, "rb") as file:
        model = file.read()
    name = f"aligner {zlib.crc32(definition.encode())} {zlib.crc32(model)}"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_worker(name, lambda: Aligner(definition, model))
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int] = []
        about: list[tuple[int, int, int, int, str]] = []
        links: list[np.ndarray] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            *counts, digests = zip(*about, strict=True)
            row = {"chunk": number, "doc_ids": doc_ids, **dict(zip(PER_DOCUMENT, counts, strict=True)), "groups_sha256": digests,
                   **postings(np.concatenate(links))}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in CHUNK], schema=CHUNK)

        for batch in slices(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found, groups, tokens = aligner.text(text)
                links.append(np.frombuffer(found, np.int64) | len(doc_ids))
                doc_ids.append(doc_id)
                about.append((tokens & 0xFFFFFFFF, tokens >> 32, groups.count(";") + bool(groups), len(found) // 8,
                              hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
                size += len(found) // 8
                if size >= CHUNK_LINKS or len(doc_ids) == CHUNK_DOCS:
                    yield chunk()
                    number, size = number + 1, 0
                    doc_ids, about, links = [], [], []
        if doc_ids:
            yield chunk()

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(index, CHUNK_COLUMNS)


def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for each document of a chunk, what its pairs' counts say."""
    for batch in slices(batches, 1):
        row = {name: column[0] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
        docs = len(row["doc_ids"])
        n_bytes = np.array(row["n_bytes"].values, np.int64)
        counts, best = np.zeros(len(n_bytes), np.int64), np.zeros(len(n_bytes), np.int64)
        if row["scores"].is_valid:
            slots, found, is_best = (np.asarray(field) for field in row["scores"].values.flatten())
            counts[slots], best[slots] = found, is_best
        slot = np.repeat(np.arange(len(n_bytes)), n_bytes)
        places = np.frombuffer(row["places"].as_py(), "<u2").astype(np.int64)
        bits = np.frombuffer(row["bits"].as_py(), np.uint8)
        count_sum, n_best = np.zeros(docs, np.int64), np.zeros(docs, np.int64)

        def add(at: np.ndarray, bits: np.ndarray, times: int) -> None:
            for cut in range(0, len(at), 1_000_000):
                some = at[cut:cut + 1_000_000]
                on = np.flatnonzero(np.unpackbits(bits[cut:cut + 1_000_000], bitorder="little"))
                some = some[on >> 3]
                doc, pair = places[some] << 3 | on & 7, slot[some]
                np.add.at(count_sum, doc, counts[pair] * times)
                np.add.at(n_best, doc, best[pair] * times)

        add(np.arange(len(bits)), bits, 1)
        for k, plane in enumerate(row["planes"].as_py()):
            n = len(plane) // 5
            add(np.frombuffer(plane, "<u4", n), np.frombuffer(plane, np.uint8, n, 4 * n), 1 << k)
        columns = ["doc_ids", *PER_DOCUMENT, "groups_sha256"]
        yield pa.RecordBatch.from_arrays(
            [*(row[c].values for c in columns), pa.array(n_best), pa.array(count_sum)],
            ["doc_id", *PER_DOCUMENT, "groups_sha256", "n_best", "count_sum"])


def pair_counts(indexed: DataFrame) -> DataFrame:
    """``a``, ``b``, in how many documents the two ids are linked (``count``), and whether no
    other B id is linked to ``a`` in more (``best``)."""
    pairs = indexed.select(F.explode(F.arrays_zip("a", "b", "n_docs")).alias("pair")).select("pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))


def link_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Token, group and link numbers of every document, and how common its links are.

    ``a_path`` is the JSON file of a byte-level BPE tokenizer, ``b_path`` a SentencePiece
    model.  A encodes the text with a space before it, as B does by itself.  ``n_best`` counts
    links whose pair is the most common one of its A id, ``count_sum`` adds up the document
    counts of all links.  ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2``.

    A null or empty text, and one that B does not give back byte for byte, has zeros and the
    digest ''.  Every row counts as a document of its own; equal ``doc_id`` do not matter.
    Other columns are left out.
    """
    indexed = stored(chunks(docs, a_path, b_path), "token-links")
    pairs = stored(pair_counts(indexed), "token-pairs")
    scores = (
        indexed.select("chunk", F.posexplode(F.arrays_zip("a", "b")).alias("slot", "pair"))
        .select("chunk", "slot", "pair.a", "pair.b").join(pairs, ["a", "b"])
        .groupBy("chunk").agg(F.collect_list(F.struct("slot", "count", "best")).alias("scores"))
    )
    columns = ["doc_ids", *PER_DOCUMENT, "groups_sha256", "n_bytes", "places", "bits", "planes", "scores"]
    return indexed.join(scores, "chunk", "left").select(*columns).mapInArrow(
        score, "doc_id long, " + "".join(f"{c} long, " for c in PER_DOCUMENT) + "groups_sha256 string, n_best long, count_sum long")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, in the folder named
    by TOKENIZER_DIR, lie over each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_tokens(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
