"""SentencePiece BPE encoding and decoding of whole texts.

The encoder never replays the merges of a text.  For every prefix of a word there is
exactly one piece that can end its encoding, so a table of last pieces is filled from
left to right:

* an Aho-Corasick automaton lists the vocabulary pieces that end at each position;
* a piece is the last one of the prefix if it follows the last piece of the shorter
  prefix before it, that is, if encoding the two pieces' joined text gives back just
  those two pieces.

The ids are then read off the table from the end of the word backwards.

No piece of such a vocabulary holds a space mark after another character, or a letter
beside a character of another kind.  Texts are therefore cut into runs of letters and
runs of other characters, and each distinct run is encoded once per task.  Runs of
spaces have pieces of their own, with the lowest priority; they are filled from the
left after the words.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import per_worker, read_documents, text_or_empty, unused
from quotematch.llm.word_ids import Remembered

SPACE = "▁"
LETTERS_OR_OTHERS = regex.compile(r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+")
# Characters of words and of runs that a task remembers, and piece pairs.
REMEMBERED_CHARS, REMEMBERED_PAIRS = 3_000_000, 300_000
# Parts at one edge of a piece: the part, when it was made, when it was merged.
Edge = list[tuple[str, float, tuple[float, float]]]
NEVER = (-math.inf, -math.inf)


class PieceEncoder:
    """Encodes texts with a byte-fallback BPE model given as its serialized bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.texts: list[bytes] = []
        self.ends = ahocorasick.Automaton()
        for i in range(self.processor.piece_size()):
            piece = self.processor.id_to_piece(i)
            self.texts.append(piece.replace(SPACE, " ").encode())
            if self.processor.is_byte(i):
                byte = int(piece[3:5], 16)
                self.bytes[byte], self.texts[i] = i, bytes([byte])
            elif self.processor.is_control(i) or self.processor.is_unknown(i):
                self.texts[i] = b""
            elif not self.processor.is_unused(i):
                self.ids[piece] = i
                self.scores[piece] = self.processor.get_score(i)
                self.ends.add_word(piece, len(piece))
        self.ends.make_automaton()
        runs = [piece for piece in self.ids if not piece.strip(SPACE)]
        self.longest_run = max(map(len, runs))
        for piece in set(self.ids).difference(runs):
            if not LETTERS_OR_OTHERS.fullmatch(piece.removeprefix(SPACE)) or SPACE in piece[1:]:
                raise ValueError(f"the piece {piece!r} spans runs of letters and others")
        self.words = Remembered(self.word, REMEMBERED_CHARS)
        self.runs = Remembered(lambda run: array("i", self.run(run)).tobytes(), REMEMBERED_CHARS)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, tuple[bool, Edge, Edge]] = {}

    def merged(self, text: str) -> list[str]:
        """Encode a short string by applying merges, best score first, leftmost on ties."""
        return self.merge(text)[0]

    def merge(self, text: str) -> tuple[list[str], Edge, Edge]:
        """The merged parts of a short string, and the parts that stood at its left and right
        edge on the way.  Each comes with the moment it was made and the moment it was merged
        into a longer part: the lowest score used so far, then the merge's own score."""
        parts = list(text)
        now = made_left = made_right = math.inf
        left: Edge = []
        right: Edge = []
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            now = min(now, best)
            if at == 0:
                left.append((parts[0], made_left, (now, best)))
                made_left = now
            if at == len(parts) - 2:
                right.append((parts[-1], made_right, (now, best)))
                made_right = now
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        left.append((parts[0] if parts else "", made_left, NEVER))
        right.append((parts[-1] if parts else "", made_right, NEVER))
        return parts, left, right

    def edges(self, piece: str) -> tuple[bool, Edge, Edge]:
        """Whether the piece encodes to itself, and its left and right edge."""
        known = self.pieces.get(piece)
        if known is None:
            parts, left, right = self.merge(piece)
            known = self.pieces[piece] = len(parts) == 1, left, right
        return known

    def can_follow(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two pieces when their texts are joined: no part
        at the right edge of one merges with a part at the left edge of the other before
        either has merged inside its own piece."""
        whole, starts, _ = self.edges(right)
        if not left:
            return whole
        whole_left, _, ends = self.edges(left)
        if not (whole and whole_left):
            return False
        for x, made_x, merged_x in ends:
            for y, made_y, merged_y in starts:
                score = self.scores.get(x + y)
                if score is not None:
                    moment = min(score, made_x, made_y), score
                    if moment > merged_x and moment >= merged_y:
                        return False
        return True

    def run(self, text: str) -> list[int]:
        """Ids of a run of letters or of other characters, read off its table of last pieces."""
        last = [0] * (len(text) + 1)
        done = 0
        for end, length in self.ends.iter(text):
            end += 1
            while done < end - 1:  # a character outside the vocabulary stands alone
                done += 1
                last[done] = last[done] or 1
            if not last[end]:
                start = end - length
                pair = text[start - last[start]:start], text[start:end]
                fits = self.pairs.get(pair)
                if fits is None:
                    if len(self.pairs) >= REMEMBERED_PAIRS:
                        self.pairs.clear()
                    fits = self.pairs[pair] = self.can_follow(*pair)
                if fits:
                    last[end] = length
        ids: list[int] = []
        end = len(text)
        while end:
            piece = text[end - (last[end] or 1):end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def word(self, word: str) -> bytes:
        """Ids of one word with its leading space mark, as 32-bit integers; none for ''."""
        runs = LETTERS_OR_OTHERS.findall(word)
        runs[:1] = [SPACE + run for run in runs[:1]]
        return b"".join(map(self.runs, runs))

    def spaces(self, count: int) -> bytes:
        """Ids of a run of space marks, as 32-bit integers."""
        full, rest = divmod(count, self.longest_run)
        pieces = [SPACE * self.longest_run] * full + self.merged(SPACE * rest)
        return np.array([self.ids[piece] for piece in pieces], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = text.replace(SPACE, " ").split(" ")
        ids = self.words.all(words)
        if "" in words:
            ids = self.with_spaces(ids)
        return np.frombuffer(b"".join(ids), np.int32)

    def with_spaces(self, words: list[bytes]) -> list[bytes]:
        """Put runs of spaces in place of the empty words between the others."""
        out, run, mark = [], 0, self.spaces(1)
        for ids in words:
            if not ids:
                run += 1
                continue
            if run and ids[:4] == mark:  # the word's own mark belongs to the run
                run, ids = run + 1, ids[4:]
            if run:
                out.append(self.spaces(run))
                run = 0
            out.append(ids)
        return [*out, self.spaces(run)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space put before the first word.  Bytes that
        are not UTF-8 give the library's replacement characters."""
        try:
            return b"".join(map(self.texts.__getitem__, ids.tolist())).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.processor.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array<int>) and ``decoded`` (string), the ids turned back into text.

    The ids equal those of the SentencePiece library without begin and end ids.  A null
    or empty text has no ids and decodes to ''.  Texts are encoded whole, at any length.
    Input columns named ``piece_ids`` or ``decoded`` are replaced; all others stay.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    name = f"piece encoder {zlib.crc32(model)}"
    result = pa.struct([("piece_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("struct<piece_ids:array<int>,decoded:string>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = per_worker(name, lambda: PieceEncoder(model))
        out = [pa.nulls(0, result)]
        for start in range(0, len(texts), 500):
            ids = [encoder.encode(t) for t in texts[start:start + 500].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            out.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(map(encoder.decode, ids), pa.string())],
                fields=list(result)))
        return pa.concat_arrays(out)

    both = encoded(text_or_empty(text))
    kept = [c for c in docs.columns if c.lower() not in ("piece_ids", "decoded")]
    encoded_name = unused(docs, "_encoded")
    return docs.select(*kept, both.alias(encoded_name)).select(*kept, f"{encoded_name}.piece_ids", f"{encoded_name}.decoded")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    The model is ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_documents(spark, root), model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
