"""Ids of whole texts from tokenizers that never look across white space.

Natural text repeats its words, so a text is cut at spaces and line ends, each distinct word
is encoded once, and a text's ids are those of its words, one after another.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from typing import Any

import numpy as np

# Characters of words that are remembered at a time, and the longest word worth it.
REMEMBERED_CHARS, LONGEST_WORD = 6_000_000, 40
# Words that the tokenizer only spells in bytes and merges: lower-case Latin letters alone, or
# signs alone.  And words that are such letters and signs one after the other.
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


# Latin-1 characters of plain text: letters, digits, white space and stops.  Stops beside each
# other would have to stay together.
PLAIN_CHARACTERS = bytes(i for i in range(256) if chr(i).isalnum() and chr(i) not in "ªºµ¹²³¼½¾") + b" \n.,"
STOPS_TOGETHER = ("..", ".,", ",.", ",,")


def is_plain(text: str) -> bool:
    """Whether lower-casing the text and cutting off its stops leaves its ids as they are."""
    try:
        odd = text.encode("latin-1").translate(None, PLAIN_CHARACTERS)
    except UnicodeEncodeError:
        return False
    return not odd and not any(stops in text for stops in STOPS_TOGETHER)


class Remembered:
    """What ``make`` returns for a string, kept for strings that keep coming.

    There are two tables.  When the first is full it takes the place of the second, whose
    strings are forgotten unless they have come again in the meantime.  ``chars`` is the room
    in each.
    """

    def __init__(self, make: Callable[[str], Any], chars: int = REMEMBERED_CHARS):
        self.make = make
        self.new: dict[str, Any] = {}
        self.old: dict[str, Any] = {}
        self.room = self.chars = chars

    def __call__(self, word: str) -> Any:
        found = self.new.get(word)
        if found is None:
            found = self.old.get(word)
            if found is None:
                found = self.make(word)
            if len(word) <= LONGEST_WORD:
                self.new[word] = found
                self.room -= len(word)
                if self.room < 0:
                    self.old, self.new, self.room = self.new, {}, self.chars
        return found

    def all(self, words: list[str]) -> list[Any]:
        """What belongs to each of the words."""
        found = list(map(self.new.get, words))
        at = -1
        try:
            while True:
                at = found.index(None, at + 1)
                found[at] = self(words[at])
        except ValueError:  # no word is left without its ids
            return found


class LowerCaseEncoder:
    """Encodes texts as a byte-level BPE ``Tokenizer`` that lower-cases, drops white space and
    marks word ends; ``definition`` is its JSON text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # How the model spells the bytes of letters beyond ASCII.
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {i: spelled.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.words = Remembered(self.word)
        self.words.new[""] = b""

    def word(self, word: str) -> bytes:
        """Ids of one word.  The tokenizer's model alone does for plain ones."""
        if not (word.isascii() and word.islower() and word.isalpha() or PLAIN_WORD.fullmatch(word)):
            parts = LETTERS_AND_SIGNS.fullmatch(word)
            if parts:
                return self.words(parts[1].lower()) + self.words(parts[2])
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return array("I", [token.id for token in self.model.tokenize(word.translate(self.spelling))]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        if is_plain(text):
            text = text.lower().replace(",", " ,").replace(".", " .")
        return b"".join(self.words.all(text.replace("\n", " ").split(" ")))
