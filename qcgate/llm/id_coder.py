"""Compress sequences of token ids with an adaptive, context-mixing range coder.

Each block of ids lists the ids that it uses, then codes their numbers in that list. Three contexts
predict the next id. Order 2 (the two ids before it) and order 1 (the id before it) each name the id
that last followed, with a confidence. How often such confidences were right so far in the block
decides which share of the probability each of the two gets. The rest goes to order 0, which keeps
frequencies of all ids of the block.

Every block starts with a fresh model, so that it can be decoded alone. Many blocks are coded side
by side, one step for all of them, so that NumPy does the work; what they teach is taken in every
`SLAB` steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 8192
LANES = 1024
SLAB = 64

_U64 = np.uint64
_PAIRS = 1 << 12  # order-2 contexts that a block can tell apart
_SHARE = 12  # bits of the shares of the three orders
_FREQUENCY = 14  # bits of the order-0 frequencies
_PARTS = (1 << _FREQUENCY) - 1
_WORD = _U64(32)
_SHORT = _U64(1 << 32)
_ALL = (1 << 64) - 1


class _Model:
    """What blocks that are coded side by side have taught so far, one row per block.

    An entry of `follows` holds the number of an id and, in its lowest two bits, how often it
    was right in a row.
    """

    def __init__(self, alphabet: np.ndarray, decodes: bool = False):
        lanes = len(alphabet)
        row = np.arange(lanes, dtype=np.int64)
        self.pair_row, self.mix_row, self.id_row = row * _PAIRS, row * 32, np.cumsum(alphabet) - alphabet
        self.follows2, self.follows1 = np.zeros(lanes * _PAIRS, np.uint16), np.zeros(alphabet.sum(), np.uint16)
        self.counts = np.ones(alphabet.sum(), np.int64)
        # For every id of every block: its block, and the parts that it and the ids before it keep at least.
        self.block = np.repeat(row, alphabet)
        self.least = np.arange(1, len(self.counts) + 1) - self.id_row[self.block] + (self.block << _FREQUENCY)
        self.free = (1 << _FREQUENCY) - alphabet
        self.number = (np.arange(len(self.counts)) - self.id_row[self.block]).astype(np.uint16) if decodes else None
        # Uses and hits of order 2, then of order 1, for each pair of confidences.
        self.tries = [np.full(lanes * 32, n, np.float64) for n in (8, 1, 8, 1)]
        self.refresh_shares()
        self.refresh_frequencies()

    def refresh_shares(self) -> None:
        uses2, hits2, uses1, hits1 = self.tries
        own = np.maximum(4000 * hits2 / uses2, 1).astype(np.int64)
        self.end2 = own.astype(_U64)
        self.end1 = (own + np.maximum((4080 - own) * hits1 / uses1, 1).astype(np.int64)).astype(_U64)

    def refresh_frequencies(self) -> None:
        """Cumulative frequencies of all blocks in one ascending row, and which id each part belongs to."""
        sums = np.concatenate([[0], np.cumsum(self.counts)])
        before, total = sums[self.id_row], np.add.reduceat(self.counts, self.id_row)
        ends = (sums[1:] - before[self.block]) * self.free[self.block] // total[self.block] + self.least
        self.ends = np.concatenate([[0], ends])
        if self.number is not None:
            self.owner = np.repeat(self.number, np.diff(self.ends))

    def contexts(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places of both contexts, the entries there, and the place of their confidences."""
        n = last.shape[-1]
        at2 = (last * 1031 + before * 37 & (_PAIRS - 1)) + self.pair_row[:n]
        at1 = last + self.id_row[:n]
        entry2, entry1 = self.follows2.take(at2).astype(np.int64), self.follows1.take(at1).astype(np.int64)
        mix = ((entry2 & 3) << 2 | entry1 & 3 | (entry2 ^ entry1 < 4) << 4) + self.mix_row[:n]
        return at2, at1, entry2, entry1, mix

    def learn(self, ids: np.ndarray, contexts: tuple[np.ndarray, ...], steps: int) -> None:
        """Take in the ids of some steps, whose contexts were looked up before; of equal contexts the last one counts."""
        at2, at1, entry2, entry1, mix = contexts
        hit2, hit1 = entry2 >> 2 == ids, entry1 >> 2 == ids
        for follows, at, entry, hit in ((self.follows2, at2, entry2, hit2), (self.follows1, at1, entry1, hit1)):
            follows[at.ravel()] = np.where(hit, np.minimum(entry + 1, entry | 3), ids << 2).ravel()
        for total, part in zip(self.tries, (None, hit2, ~hit2, hit1 & ~hit2), strict=True):
            total += np.bincount(mix.ravel(), None if part is None else part.ravel(), len(total))
        np.add.at(self.counts.ravel(), (ids + self.id_row[: ids.shape[1]]).ravel(), 2)
        self.refresh_shares()
        if steps <= 4 * SLAB or steps % (8 * SLAB) == 0:
            self.refresh_frequencies()


def _slabs(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first step, end, blocks that are that long); `lengths` is descending."""
    first = 0
    while first < lengths[0]:
        lanes = int((lengths > first).sum())
        end = min((first // SLAB + 1) * SLAB, int(lengths[lanes - 1]))
        yield first, end, lanes
        first = end


def _encode(ids: np.ndarray, lengths: np.ndarray, alphabet: np.ndarray) -> list[bytes]:
    """Code a table of numbers with a row per step and a column per block."""
    model, lanes = _Model(alphabet), len(lengths)
    low, size = np.zeros(lanes, _U64), np.full(lanes, _ALL, _U64)
    # Word 0 stays empty. A carry adds one to the word before, which may then exceed 32 bits until the end.
    words = np.zeros((len(ids) + 4, lanes), np.int64)
    flat, used = words.ravel(), np.arange(lanes, dtype=np.int64) + lanes
    past = np.concatenate([np.zeros((2, lanes), np.int64), ids])
    for first, end, n in _slabs(lengths):
        own = ids[first:end, :n]
        contexts = model.contexts(past[first + 1 : end + 1, :n], past[first:end, :n])
        _, _, entry2, entry1, mix = contexts
        hit2, hit1 = entry2 >> 2 == own, entry1 >> 2 == own
        hit, end2, end1, place = hit2 | hit1, model.end2.take(mix), model.end1.take(mix), own + model.id_row[:n]
        share_begin = np.where(hit2, _U64(0), np.where(hit1, end2, end1))
        share = np.where(hit2, end2, np.where(hit1, end1, _U64(1 << _SHARE))) - share_begin
        begin = model.ends.take(place)
        frequency = np.where(hit, 1 << _FREQUENCY, model.ends.take(place + 1) - begin).astype(_U64)
        begin = np.where(hit, 0, begin & _PARTS).astype(_U64)
        for step in range(end - first):
            part = size[:n] >> _U64(_SHARE)
            inner = share[step] * part >> _U64(_FREQUENCY)
            moved = low[:n] + (share_begin[step] * part + begin[step] * inner)
            carry = np.flatnonzero(moved < low[:n])
            if len(carry):
                flat[used[carry] - lanes] += 1
            narrowed = frequency[step] * inner
            short = np.flatnonzero(narrowed < _SHORT)
            flat[used[short]] = moved[short] >> _WORD
            used[short] += lanes
            moved[short] <<= _WORD
            narrowed[short] <<= _WORD
            low[:n], size[:n] = moved, narrowed
        model.learn(own, contexts, end)
    for shift in (_WORD, _U64(0)):
        flat[used] = low >> shift & _U64(0xFFFFFFFF)
        used += lanes
    while len(over := np.flatnonzero(flat >> 32)):
        flat[over] &= 0xFFFFFFFF
        flat[over - lanes] += 1
    table = np.ascontiguousarray(words.T, "<u4")
    return [row[1:n].tobytes() for row, n in zip(table, used // lanes, strict=True)]


def _decode(data: list[bytes], lengths: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """The table that `_encode` was given."""
    model, lanes = _Model(alphabet, decodes=True), len(lengths)
    longest = max(len(d) for d in data) + 4
    flat = np.frombuffer(b"".join(d.ljust(longest, b"\0") for d in data), "<u4").reshape(lanes, -1).T.astype(_U64).ravel()
    used = np.arange(lanes, dtype=np.int64) + 2 * lanes
    code, size = flat[:lanes] << _WORD | flat[lanes : 2 * lanes], np.full(lanes, _ALL, _U64)
    past = np.zeros((lengths[0] + 2, lanes), np.int64)
    for first, end, n in _slabs(lengths):
        base, seen = np.arange(n) << _FREQUENCY, []
        for step in range(first, end):
            found = model.contexts(past[step + 1, :n], past[step, :n])
            seen.append(found)
            _, _, entry2, entry1, mix = found
            end2, end1 = model.end2.take(mix), model.end1.take(mix)
            own_code, part = code[:n], size[:n] >> _U64(_SHARE)
            hit2, hit = own_code < end2 * part, own_code < end1 * part
            share_begin = np.where(hit2, _U64(0), np.where(hit, end2, end1))
            share = np.where(hit2, end2, np.where(hit, end1, _U64(1 << _SHARE))) - share_begin
            inner = share * part >> _U64(_FREQUENCY)
            left = own_code - share_begin * part
            at = np.minimum(left // inner, _U64(_PARTS)).astype(np.int64)
            number = model.owner.take(base + at)
            place = model.id_row[:n] + number
            begin = model.ends.take(place)
            narrowed = np.where(hit, 1 << _FREQUENCY, model.ends.take(place + 1) - begin).astype(_U64) * inner
            left -= np.where(hit, 0, begin & _PARTS).astype(_U64) * inner
            short = np.flatnonzero(narrowed < _SHORT)
            left[short] = left[short] << _WORD | flat[used[short]]
            used[short] += lanes
            narrowed[short] <<= _WORD
            code[:n], size[:n] = left, narrowed
            past[step + 2, :n] = np.where(hit2, entry2 >> 2, np.where(hit, entry1 >> 2, number))
        model.learn(past[first + 2 : end + 2, :n], tuple(np.stack(x) for x in zip(*seen, strict=True)), end)
    return past[2:]


def encode_ids(ids: np.ndarray, block: int = BLOCK_IDS) -> list[tuple[int, int, bytes]]:
    """Blocks of up to `block` ids each, as (number of ids, CRC-32 of the data, data).

    Ids lie below 2 ** 32, and a block has up to 8,192 of them. The data begins with the number of
    different ids and the gaps between them, as little-endian 32-bit integers that are deflated.
    """
    out = []
    for first in range(0, len(ids), block * LANES):
        part = np.asarray(ids[first : first + block * LANES], np.int64)
        lengths = np.minimum(len(part) - np.arange(0, len(part), block), block)
        table = np.zeros((len(lengths), lengths[0]), np.int64)
        heads = []
        for row, n, start in zip(table, lengths, range(0, len(part), block), strict=True):
            own, row[:n] = np.unique(part[start : start + n], return_inverse=True)
            heads.append(own)
        data = _encode(np.ascontiguousarray(table.T), lengths, np.array([len(h) for h in heads]))
        for n, head, body in zip(lengths, heads, data, strict=True):
            packed = zlib.compress(np.diff(head, prepend=0).astype("<u4").tobytes())
            record = len(packed).to_bytes(4, "little") + packed + body
            out.append((int(n), zlib.crc32(record), record))
    return out


def decode_ids(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of any blocks, one after the other; raises ValueError where a checksum differs."""
    if any(zlib.crc32(record) != expected for _, expected, record in blocks):
        raise ValueError("a block of token ids is damaged")
    out = [np.zeros(0, np.int64)]
    for first in range(0, len(blocks), LANES):
        part = sorted(enumerate(blocks[first : first + LANES]), key=lambda b: -b[1][0])
        heads, bodies = [], []
        for _, (_, _, record) in part:
            cut = 4 + int.from_bytes(record[:4], "little")
            heads.append(np.cumsum(np.frombuffer(zlib.decompress(record[4:cut]), "<u4").astype(np.int64)))
            bodies.append(record[cut:])
        lengths = np.array([b[0] for _, b in part])
        numbers = np.ascontiguousarray(_decode(bodies, lengths, np.array([len(h) for h in heads])).T)
        found = {i: head[row[:n]] for (i, _), head, row, n in zip(part, heads, numbers, lengths, strict=True)}
        out += [found[i] for i in range(len(part))]
    return np.concatenate(out)
