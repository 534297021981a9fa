"""A context-mixing range coder for token ids.

Ids are cut into blocks.  Every block starts from the same state, so any block can be read
alone, and a damaged one spoils no other.  Three models predict each id:

* order 2 and order 1 each guess the id that last followed the two ids, or the one id, before
  this place in the block, and know how often in a row that guess held;
* order 0 gives every id its share of all ids that are written together (``Shares``).

How much probability the two guesses get is learned within the block for each pairing of
their strengths.  What they leave goes to order 0.  The mixed probabilities drive an
arithmetic coder with a 64-bit interval, which puts out 32-bit words.  All arithmetic is on
integers, so that any machine reads what another wrote.

NumPy runs many blocks side by side, one id of each at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
# Blocks coded side by side.
LANES = 4096
# Slots that hold guesses of order 1 and order 2, for each block; all lanes together fit a
# processor cache.
SLOTS_1, SLOTS_2 = 1 << 7, 1 << 8
# A guess is kept as the id and four bits below it: two for its strength, which rises from 0 to
# 3 while the guess holds, and two left empty for the strength of the other order's guess.
BELOW, STATES = 4, 16
# Parts of the probability: of the guesses, and of order 0 within what they leave.
GUESS_BITS, SHARE_BITS = 12, 17
ALL = 1 << GUESS_BITS
CODE_BITS = np.uint64(GUESS_BITS + SHARE_BITS)
# Chances that a guess of each strength holds, of 2**16, before any has been seen.
FIRST_CHANCES = np.array([3_000, 16_000, 32_000, 48_000])
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
FULL_RANGE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Shares:
    """Order 0: the share of each id, in parts of ``2**SHARE_BITS``, one at least for each id
    that occurs.  ``counts`` has the number of times that each id occurs."""

    def __init__(self, counts: np.ndarray):
        present = np.flatnonzero(counts)
        if len(present) > 1 << SHARE_BITS - 1:
            raise ValueError(f"{len(present)} different ids are more than the coder can tell apart")
        spare = (1 << SHARE_BITS) - len(present)
        ends = np.cumsum(counts[present]) * spare // max(1, counts.sum()) + np.arange(1, len(present) + 1)
        self.width = np.zeros(len(counts), np.int64)
        self.width[present] = np.diff(ends, prepend=0)
        self.start = np.cumsum(self.width) - self.width
        self.id_at = np.repeat(np.arange(len(counts), dtype=np.int32), self.width)


class Mixer:
    """What the guesses have learned so far, for each of ``lanes`` blocks."""

    def __init__(self, lanes: int):
        lane = np.arange(lanes)
        self.table_1, self.table_2 = np.zeros(lanes * SLOTS_1, np.int32), np.zeros(lanes * SLOTS_2, np.int32)
        self.first_1, self.first_2, self.first_state = lane * SLOTS_1, lane * SLOTS_2, lane * STATES
        # Both guesses' chances in one number, order 2 above order 1.
        self.chances = np.tile((FIRST_CHANCES[:, None] << 32 | FIRST_CHANCES // 4).ravel(), lanes)
        self.last = self.mixed = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        """Look up both guesses, and the parts of the probability that they get."""
        self.slot_1 = self.first_1 + (self.last * 40503 >> 5 & SLOTS_1 - 1)
        self.slot_2 = self.first_2 + ((self.last * 40503 ^ self.mixed) >> 4 & SLOTS_2 - 1)
        self.known_1, self.known_2 = self.table_1.take(self.slot_1), self.table_2.take(self.slot_2)
        self.guess_1, self.guess_2 = self.known_1 >> BELOW, self.known_2 >> BELOW
        self.state = self.first_state + ((self.known_1 | self.known_2) & STATES - 1)
        self.held = self.chances.take(self.state)
        self.part_2 = (self.held >> 36) + 1
        self.both = self.part_2 + ((self.held & 0xFFFFFFFF) >> 4) + 1

    def learn(self, ids: np.ndarray, is_2: np.ndarray, is_1: np.ndarray) -> None:
        """Take in the ids that came; ``is_2`` and ``is_1`` tell whose guess was used."""
        moved = self.held - (self.held >> 5 & 0x7FF000007FF)
        self.chances[self.state] = moved + is_2 * (2_000 << 32) + is_1 * 2_000
        fresh = ids << BELOW
        # A guess that held grows stronger; any other gives way.
        self.table_1[self.slot_1] = np.where(self.guess_1 == ids, np.minimum(self.known_1 + 1, fresh + 3), fresh)
        self.table_2[self.slot_2] = np.where(is_2, np.minimum(self.known_2 + 4, fresh + 12), fresh)
        self.last, self.mixed = ids, self.last * 60493


def renew(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose interval is below 2**32, and their next word.  The interval is cut where it
    reaches into the following word, and then moves up by one word."""
    at = (size <= LOW_WORD).nonzero()[0]
    lows = low[at]
    rest = lows & LOW_WORD
    size[at] = np.minimum(size[at], LOW_WORD + np.uint64(1) - rest) << WORD
    low[at] = rest << WORD
    return at, lows >> WORD


def encode_lanes(ids: np.ndarray, shares: Shares) -> list[bytes]:
    """The words of each lane of ``ids`` (places x lanes)."""
    places, lanes = ids.shape
    mixer = Mixer(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, FULL_RANGE)
    words = np.zeros((lanes, places + 3), np.uint32)
    written = np.zeros(lanes, np.int64)
    for now in ids:
        mixer.predict()
        is_2 = mixer.guess_2 == now
        is_1 = (mixer.guess_1 == now) > is_2
        left = ALL - mixer.both
        start = np.where(is_1, mixer.part_2 << SHARE_BITS, (mixer.both << SHARE_BITS) + left * shares.start.take(now))
        width = np.where(is_1, (mixer.both - mixer.part_2) << SHARE_BITS, left * shares.width.take(now))
        start[is_2] = 0
        np.copyto(width, mixer.part_2 << SHARE_BITS, where=is_2)
        size >>= CODE_BITS
        low += start.view(np.uint64) * size
        size *= width.view(np.uint64)
        at, out = renew(low, size)
        words[at, written[at]] = out
        written[at] += 1
        mixer.learn(now, is_2, is_1)
    lane = np.arange(lanes)
    for shift in (WORD, np.uint64(0)):
        words[lane, written] = low >> shift & LOW_WORD
        written += 1
    return [row[:n].astype("<u4").tobytes() for row, n in zip(words, written.tolist(), strict=True)]


def decode_lanes(blocks: list[bytes], places: int, shares: Shares) -> np.ndarray:
    """The ids (places x lanes) of blocks that all hold ``places`` ids."""
    lanes = len(blocks)
    words = np.zeros((lanes, max(map(len, blocks)) // 4 + 2), np.uint32)
    for row, block in zip(words, blocks, strict=True):
        row[:len(block) // 4] = np.frombuffer(block, "<u4")
    mixer = Mixer(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, FULL_RANGE)
    ahead = words[:, 0].astype(np.uint64) << WORD | words[:, 1]  # how far the code lies above the interval's start
    read = np.full(lanes, 2)
    ids = np.zeros((places, lanes), np.int64)
    for place in range(places):
        mixer.predict()
        size >>= CODE_BITS
        code = (ahead // size).view(np.int64)
        part = code >> SHARE_BITS
        is_2 = part < mixer.part_2
        is_1 = (part < mixer.both) > is_2
        left = ALL - mixer.both
        drawn = (code - (mixer.both << SHARE_BITS)) // left
        drawn = shares.id_at.take(drawn, mode="clip")
        now = np.where(is_1, mixer.guess_1, drawn)
        start = np.where(is_1, mixer.part_2 << SHARE_BITS, (mixer.both << SHARE_BITS) + left * shares.start.take(drawn))
        width = np.where(is_1, (mixer.both - mixer.part_2) << SHARE_BITS, left * shares.width.take(drawn))
        start[is_2] = 0
        np.copyto(now, mixer.guess_2, where=is_2)
        np.copyto(width, mixer.part_2 << SHARE_BITS, where=is_2)
        offset = start.view(np.uint64) * size
        low += offset
        ahead -= offset
        size *= width.view(np.uint64)
        at, _ = renew(low, size)
        ahead[at] = ahead[at] << WORD | words[at, read[at]]
        read[at] += 1
        ids[place] = now
        mixer.learn(now, is_2, is_1)
    return ids


def encode_ids(ids: np.ndarray, shares: Shares) -> list[bytes]:
    """Blocks of ids.

    All blocks hold the same number of ids, at most ``BLOCK_IDS``; the last id fills up the
    last one.  A block is a CRC-32 of its words, little-endian, and the words.
    """
    count = -(-len(ids) // BLOCK_IDS)
    if not count:
        return []
    places = -(-len(ids) // count)
    filled = np.full(count * places, ids[-1], np.int64)
    filled[:len(ids)] = ids
    rounds = -(-count // LANES)
    blocks = [block for rows in np.array_split(filled.reshape(count, places), rounds)
              for block in encode_lanes(np.ascontiguousarray(rows.T), shares)]
    return [zlib.crc32(block).to_bytes(4, "little") + block for block in blocks]


def decode_ids(blocks: list[bytes], length: int, shares: Shares) -> np.ndarray:
    """The ``length`` ids that ``encode_ids`` made the blocks of."""
    for number, block in enumerate(blocks):
        if zlib.crc32(block[4:]) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {number} of {len(blocks)} is damaged")
    if not blocks:
        return np.zeros(0, np.int64)
    places = -(-length // len(blocks))
    rounds = -(-len(blocks) // LANES)
    cuts = [len(blocks) * i // rounds for i in range(rounds + 1)]
    return np.concatenate([decode_lanes([block[4:] for block in blocks[i:j]], places, shares).T.ravel()
                           for i, j in zip(cuts, cuts[1:], strict=False)])[:length]
