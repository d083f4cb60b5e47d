"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that share nothing but a table of how frequent each id
is among all of them: what the models learn starts afresh in each block, and
each carries its length and a checksum. Because blocks are independent, many
are coded side by side, one numpy lane per block.

Inside a block, the two last ids (order 2) and the last id (order 1) each
predict the next one: the id that followed them last time, trusted by how
often such a guess has come true. Frequencies (order 0) predict without
regard to what came before. The three are mixed: one symbol says which guess
holds, with odds learnt for every mix of both trusts and the frequency of the
guessed id. Where neither holds, the id is coded by its frequency. Guesses
change with every id, odds at the steps in ``REFRESH``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 2048                 # ids of a full block
HEADER = struct.Struct("<4sII")  # magic, number of ids, checksum of the ids as unsigned 32-bit integers
MAGIC = b"IDS4"
SLOTS = 1024                 # remembered contexts of each order
REFRESH = [0, 16, 48, 112, 240, 496, 752, 1008, 1264, 1520, 1776, BLOCK]
ODDS_BITS, ID_BITS = 10, 18      # odds of guesses and frequencies of ids are parts of these powers of two
BITS = ODDS_BITS + ID_BITS       # an id is coded as a part of this power of two
MIXES = 128                      # kinds of predictions that have odds of their own
LANES = 4096                     # blocks coded side by side
LEAST = 1 << 32              # intervals are kept between this and 2^48, and move by words of 16 bits


class Writer:
    """Range encoders side by side."""

    def __init__(self, lanes: int, steps: int) -> None:
        self.low, self.range = np.zeros(lanes, np.int64), np.full(lanes, (1 << 48) - 1)
        self.words = np.zeros((lanes, 5 * steps // 2 + 16), np.int32)
        self.at = np.arange(lanes) * self.words.shape[1]

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        """Code [start, start + width) of 2^``BITS`` in the first lanes, then give out the leading words of small intervals."""
        lanes = len(start)
        low, span, at, words = self.low[:lanes], self.range[:lanes], self.at[:lanes], self.words.reshape(-1)
        span >>= BITS
        low += span * start
        span *= width
        small = span < LEAST
        top = low >> 32
        words[at] = top  # overwritten later where the interval isn't small
        at += small
        top *= small
        low -= top << 32
        bits = small * np.int64(16)
        low <<= bits
        span <<= bits
        while len(few := np.flatnonzero(span < LEAST)):
            words[at[few]] = low[few] >> 32
            at[few] += 1
            low[few] = (low[few] & LEAST - 1) << 16
            span[few] <<= 16

    def finish(self) -> list[bytes]:
        for _ in range(3):
            self.words.reshape(-1)[self.at] = self.low >> 32
            self.low = (self.low & LEAST - 1) << 16
            self.at += 1
        used = self.at - np.arange(len(self.at)) * self.words.shape[1]
        words = self.words[:, :used.max()]
        while len(carried := np.flatnonzero(words > 0xFFFF)):
            lane, at = np.divmod(carried, words.shape[1])
            words[lane, at] &= 0xFFFF
            words[lane, at - 1] += 1
        return [row[:n].tobytes() for row, n in zip(words.astype("<u2"), used)]


class Reader:
    """Range decoders side by side: ``low`` is how far the coded number lies above the interval's start."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.at = words, np.arange(len(words)) * words.shape[1] + 3
        self.low = words[:, :3].astype(np.int64) @ np.array([LEAST, 1 << 16, 1])
        self.range = np.full(len(words), (1 << 48) - 1)

    def target(self, lanes: int) -> np.ndarray:
        """Where in [0, 2^``BITS``) the coded id lies. Both numbers are below 2^48, so the quotient is exact."""
        self.range[:lanes] >>= BITS
        return np.minimum((self.low[:lanes] / self.range[:lanes]).astype(np.int64), (1 << BITS) - 1)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        """Go on behind the id whose place was asked for last."""
        lanes = len(start)
        low, span, at, words = self.low[:lanes], self.range[:lanes], self.at[:lanes], self.words.reshape(-1)
        low -= span * start
        span *= width
        small = span < LEAST
        bits = small * np.int64(16)
        low <<= bits
        low += words.take(at, mode="clip") * small
        at += small
        span <<= bits
        while len(few := np.flatnonzero(span < LEAST)):
            low[few] = (low[few] << 16) | words.take(at[few], mode="clip")
            at[few] += 1
            span[few] <<= 16


class Frequencies:
    """Order-0 frequencies of the ids of all blocks, as parts of 2^``ID_BITS``."""

    def __init__(self, stored: bytes) -> None:
        planes = np.frombuffer(zlib.decompress(stored), np.uint8).reshape(6, -1)
        known = np.cumsum(np.ascontiguousarray(planes[:2].T).view("<u2")[:, 0], dtype=np.int64)
        width = np.ascontiguousarray(planes[2:].T).view("<u4")[:, 0].astype(np.int64)
        # Start and width of each id in one number, behind those of an id that was guessed.
        self.place, self.rank = np.zeros((1 << 16) + 1, np.int64), np.zeros(1 << 16, np.int64)
        self.place[0], self.place[known + 1] = 1 << ID_BITS, np.cumsum(width) - width << 20 | width
        self.common = known[width.argmax()] if len(known) else 0
        # A guess at one of the few most frequent ids says little; those at rare ones say most.
        self.rank[known] = np.digitize(width, [1 << ID_BITS - 12, 1 << ID_BITS - 9, 1 << ID_BITS - 6]) * 128
        self.at = np.repeat(known.astype(np.int32), width)

    @staticmethod
    def stored(blocks: list[np.ndarray]) -> bytes:
        """The table for these blocks: steps between the ids that occur, and their widths, byte by byte."""
        counts = np.bincount(np.concatenate([np.empty(0, np.int32), *blocks]).astype(np.int64), minlength=1 << 16)
        known = np.flatnonzero(counts)
        width = 1 + counts[known] * ((1 << ID_BITS) - len(known)) // max(1, counts.sum())
        if len(width):
            width[width.argmax()] += (1 << ID_BITS) - width.sum()
        steps = np.diff(known, prepend=0).astype("<u2").view(np.uint8).reshape(-1, 2)
        return zlib.compress(np.hstack([steps, width.astype("<u4").view(np.uint8).reshape(-1, 4)]).T.tobytes())


def _odds(counts: np.ndarray) -> np.ndarray:
    """Odds of "order 2 is right", "order 1 is right" and "neither", for each lane and mix of trusts.

    Each is a start and a width in one number. The fourth number has the upper ends of the first two.
    """
    most = 1 << ODDS_BITS
    far, near, neither = (np.ascontiguousarray(counts[..., k], np.float32) for k in range(3))
    scale = most / (far + near + neither)
    first = np.clip((far * scale).astype(np.int32), 8, most - 24)
    second = np.clip(((far + near) * scale).astype(np.int32), first + 8, most - 8)
    return np.stack([first, first << 11 | second - first, second << 11 | most - second, first << 11 | second], -1).reshape(-1)


def _run(count: np.ndarray, coder: Writer | Reader, ids: np.ndarray, known: Frequencies) -> None:
    """Code or decode ``ids`` [step, lane]; lanes are sorted by falling count, so the active ones come first.

    A lane goes on to the next refresh after its last id, with the most frequent id. Choices between lanes are
    sums and products of truth values, which numpy works out much faster than selections.
    """
    every = len(count)
    decoding = isinstance(coder, Reader)
    far_guess = np.zeros(every * SLOTS, np.int32)   # 16 times the id, plus 4 times its trust of 0 to 3
    near_guess = np.zeros(every * SLOTS, np.int32)  # 4 times the id, plus its trust
    one = two = np.zeros(every, np.int32)
    trust = np.arange(MIXES)
    counts = np.tile(np.stack([1 + 4 * (trust >> 2 & 3), 1 + 2 * (trust & 3), np.full(MIXES, 6), np.zeros(MIXES, int)], 1)
                     .astype(np.int32), (every, 1, 1))
    for begin, stop in zip(REFRESH, REFRESH[1:]):
        lanes = int(np.searchsorted(-count, -begin))
        if not lanes:
            break
        odds = _odds(counts[:lanes])
        lane, one, two = np.arange(lanes), one[:lanes], two[:lanes]
        slots, mixes, events = lane * SLOTS, lane * (MIXES * 4), np.empty((stop - begin, lanes), np.int32)
        for step in range(begin, stop):
            far_slot = slots + ((one * 40503 + two * 30011 >> 3) & SLOTS - 1)
            near_slot = slots + (one & SLOTS - 1)
            far_held, near_held = far_guess.take(far_slot, mode="clip"), near_guess.take(near_slot, mode="clip")
            far, near = far_held >> 4, near_held >> 2
            far_trust, near_trust = far_held & 12, near_held & 3
            mix = ((far_trust | near_trust) + (far == near) * np.int32(16)) * 4 + mixes + known.rank.take(far, mode="clip")
            if decoding:
                place = coder.target(lanes)
                ends, part = odds.take(mix + 3, mode="clip"), place >> ID_BITS
                kind = (part >= ends >> 11).astype(np.int32) + (part >= (ends & 2047))
            else:
                now = ids[step, :lanes]
                kind = (now != far) * (np.int32(1) + (now != near))
            mix += kind
            chosen = odds.take(mix, mode="clip").astype(np.int64)
            start, width, miss = chosen >> 11, chosen & 2047, kind >> 1
            start <<= ID_BITS
            if decoding:
                place -= start
                now = far + (near - far) * (kind & 1)
                now += (known.at.take((place / width).astype(np.int64), mode="clip") - now) * miss
                ids[step, :lanes] = now
            inner = known.place.take((now + 1) * miss, mode="clip")
            start += (inner >> 20) * width
            width *= inner & (1 << 20) - 1
            coder.narrow(start, width)
            events[step - begin] = mix
            far_guess[far_slot] = (now << 4) + np.minimum(far_trust + 4, 12) * (now == far)
            near_guess[near_slot] = (now << 2) + np.minimum(near_trust + 1, 3) * (now == near)
            one, two = now, one
        seen = np.bincount(events.T.reshape(-1), minlength=lanes * MIXES * 4)
        counts[:lanes] += 4 * seen.reshape(lanes, MIXES, 4).astype(np.int32)


def _steps(longest: int) -> int:
    """Steps until the first refresh at or after the end of the longest block."""
    return next(stop for stop in REFRESH if stop >= longest)


def encode_blocks(blocks: list[np.ndarray]) -> tuple[bytes, list[bytes]]:
    """(table of frequencies, each block of up to ``BLOCK`` ids below 65,536 as bytes)."""
    if any(len(b) and (b.max() >= 1 << 16 or b.min() < 0) for b in blocks):
        raise ValueError("ids must lie between 0 and 65,535")
    table = Frequencies.stored(blocks)
    known = Frequencies(table)
    if not len(known.at):
        return table, [HEADER.pack(MAGIC, 0, 0)] * len(blocks)
    order = sorted(range(len(blocks)), key=lambda k: -len(blocks[k]))
    out = [b""] * len(blocks)
    for begin in range(0, len(order), LANES):
        chosen = order[begin:begin + LANES]
        count = np.array([len(blocks[k]) for k in chosen])
        ids = np.full((_steps(count[0]), len(count)), known.common, np.int32)
        for lane, k in enumerate(chosen):
            ids[:len(blocks[k]), lane] = blocks[k]
        coder = Writer(len(count), len(ids))
        _run(count, coder, ids, known)
        for k, words in zip(chosen, coder.finish()):
            out[k] = HEADER.pack(MAGIC, len(blocks[k]), zlib.crc32(blocks[k].astype("<u4").tobytes())) + words
    return table, out


def decode_blocks(table: bytes, coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block, given the table that it was coded with; fails if one doesn't match its checksum."""
    known = Frequencies(table)
    heads = [HEADER.unpack_from(x) for x in coded]
    if any(h[0] != MAGIC or h[1] > BLOCK for h in heads):
        raise ValueError("not a block of coded ids")
    order = sorted(range(len(coded)), key=lambda k: -heads[k][1])
    out = [np.empty(0, np.uint32)] * len(coded)
    for begin in range(0, len(order), LANES):
        chosen = order[begin:begin + LANES]
        count = np.array([heads[k][1] for k in chosen])
        if not count.any():
            break
        words = np.zeros((len(count), max(len(coded[k]) for k in chosen) // 2 + 8), np.uint16)
        for lane, k in enumerate(chosen):
            part = np.frombuffer(coded[k], "<u2", offset=HEADER.size)
            words[lane, :len(part)] = part
        ids = np.zeros((_steps(count[0]), len(count)), np.int32)
        _run(count, Reader(words), ids, known)
        for lane, (k, block) in enumerate(zip(chosen, np.ascontiguousarray(ids.T, "<u4"))):
            out[k] = block[:count[lane]]
            if zlib.crc32(out[k].tobytes()) != heads[k][2]:
                raise ValueError("a block of coded ids doesn't match its checksum")
    return out
