"""Compressed files of token ids: context mixing and range coding in independent blocks.

Ids are predicted from the two before them, from the one before, and from none. For each context
the first two orders know the id that follows it most often, and how sure that is. What is coded is
which of them was right, or else the id itself by how frequent it is. The odds of these three cases
are a mixture of three distributions, chosen by how sure each order is.

All of this is learnt from a whole file before it is coded, and stored in front of the blocks. So
the encoder has no model to update, and a block needs none of the others: it has a checksum and can
be read alone. Blocks are coded side by side, each step being a few numpy operations over all.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BLOCK = 1024
MAGIC = b"TOK2"
_HEADER = struct.Struct("<4sIQI")  # magic, ids in a block, ids in the file, bytes of the model

MAX_ID = 65535
_IDS = MAX_ID + 1
_LEVELS = 8  # of how sure an order is
_CASES = 3

# Shares are out of 2**12 for the cases, and out of 2**18 for the ids within the last case.
_CASE_BITS, _ID_BITS = 12, 18
_SHARES = np.uint64(_CASE_BITS + _ID_BITS)
_ID_SHIFT = np.uint32(_ID_BITS)

_SETTLED, _LEAST = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD, _TOP = np.uint64(16), np.uint64(48)


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Whole numbers in proportion to ``counts`` that add up to ``total``; what was counted keeps at least 1."""
    seen = counts > 0
    shares = counts * (total - int(seen.sum())) // max(int(counts.sum()), 1) + seen
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


def _contexts(last: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the contexts of one and of two ids in tables of ``size``, a power of two."""
    mask = np.uint32(size - 1)
    return last & mask, (last * np.uint32(40503) + before * np.uint32(9973)) & mask


def _expected(contexts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each context the id that follows most often, plus 65,536 times how sure that is."""
    pairs = np.sort(contexts << np.uint32(16) | ids)
    begins = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    times, pairs = np.diff(begins, append=len(pairs)), pairs[begins]
    context = pairs >> np.uint32(16)
    groups = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    best = np.maximum.reduceat(times << 16 | (pairs & np.uint32(MAX_ID)), groups)
    sure = (best >> 16) * _LEVELS // (np.add.reduceat(times, groups) + 1)
    table = np.zeros(size, np.uint32)
    table[context[groups]] = sure << 16 | best & MAX_ID
    return table


@dataclass
class _Model:
    """What the ids of a file look like: expected ids by context, odds of the cases, shares of ids."""

    one: np.ndarray
    two: np.ndarray
    odds: np.ndarray  # rows: no context, then each level of order 1, then each level of order 2
    ids: np.ndarray

    def __post_init__(self) -> None:
        none, one, two = np.split(self.odds.astype(np.int64), [1, 1 + _LEVELS])
        mixed = np.cumsum(none + one[None, :] + 2 * two[:, None], axis=2).reshape(-1, _CASES)
        #: Where the second and the third case begin, by the levels of order 2 and order 1.
        self.second, self.third = (mixed[:, case].astype(np.uint32) for case in (0, 1))
        self.before = (np.cumsum(self.ids, dtype=np.int64) - self.ids).astype(np.uint32)

    @classmethod
    def learn(cls, ids: np.ndarray, contexts: tuple[np.ndarray, np.ndarray], size: int) -> _Model:
        one, two = (_expected(context, ids, size) for context in contexts)
        first, second = one.take(contexts[0]), two.take(contexts[1])
        case = _case_of(ids, first, second)
        levels = [np.zeros(1, np.uint32), first >> np.uint32(16), second >> np.uint32(16)]
        counts = [np.bincount(level * _CASES + case, minlength=n * _CASES) for level, n in zip(levels, (1, _LEVELS, _LEVELS))]
        # No case ever has a share of zero.
        odds = [_shares(row + 1, 1 << (_CASE_BITS - 2)) for row in np.concatenate(counts).reshape(-1, _CASES)]
        rare = np.bincount(ids[case == 2], minlength=_IDS)
        return cls(one, two, np.array(odds, np.uint32), _shares(rare, 1 << _ID_BITS).astype(np.uint32))

    def pack(self) -> bytes:
        return zlib.compress(np.concatenate([self.odds.ravel(), self.ids, self.one, self.two]).astype("<u4").tobytes(), 1)

    @classmethod
    def unpack(cls, content: bytes) -> _Model:
        try:
            values = np.frombuffer(zlib.decompress(content), "<u4")
        except zlib.error as error:
            raise ValueError("the model is damaged") from error
        odds, ids, tables = np.split(values, np.cumsum([(1 + 2 * _LEVELS) * _CASES, _IDS]))
        return cls(*np.split(tables, 2), odds.reshape(-1, _CASES), ids)


def _case_of(ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """0 where order 2 expected the id, 1 where only order 1 did, else 2."""
    wrong_one, wrong_two = ((table & np.uint32(MAX_ID) != ids).view(np.uint8) for table in (one, two))
    return wrong_two * (wrong_one + np.uint8(1))


def _intervals(model: _Model, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of the share of each id, out of 2**30, where the two orders expected ``one`` and ``two``."""
    level = (two >> np.uint32(16)) * np.uint32(_LEVELS) + (one >> np.uint32(16))
    second, third = model.second.take(level), model.third.take(level)
    case = _case_of(ids, one, two)
    begin = np.where(case == 0, np.uint32(0), second) << _ID_SHIFT
    size = np.where(case == 0, second, third - second) << _ID_SHIFT
    rare = case == 2
    rest = np.uint32(1 << _CASE_BITS) - third
    np.copyto(begin, (third << _ID_SHIFT) + rest * model.before.take(ids), where=rare)
    np.copyto(size, rest * model.ids.take(ids), where=rare)
    return begin, size


def _encode_blocks(shares: Iterable[tuple[np.ndarray, np.ndarray]], length: int, blocks: int) -> list[bytes]:
    """Code ids by where their shares begin and how large they are: ``length`` steps over all blocks."""
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, 3 * length + 8), np.uint16), np.zeros(blocks, np.int64)
    for start, share in shares:
        width >>= _SHARES
        low += start * width
        width *= share
        # Put out leading words that no longer change, until the width suffices again.
        while len(at := _narrow(low, width)):
            own = low[at]
            out[at, used[at]] = own >> _TOP
            used[at] += 1
            low[at] = own << _WORD
    row = np.arange(blocks)
    for word in range(4):
        out[row, used + word] = low >> np.uint64(48 - 16 * word) & np.uint64(0xFFFF)
    return [words[: n + 4].astype("<u2").tobytes() for words, n in zip(out, used)]


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The blocks whose leading word is settled, or has to be; their width grows by a word."""
    fixed = (low ^ (low + width)) < _SETTLED
    at = np.flatnonzero(fixed | (width < _LEAST))
    if len(at):
        width[at] = np.where(fixed[at], width[at], (~low[at] + np.uint64(1)) & (_LEAST - np.uint64(1))) << _WORD
    return at


def _decode_blocks(coded: list[bytes], length: int, model: _Model) -> np.ndarray:
    """The ids of each block, as columns."""
    blocks, contexts = len(coded), len(model.one)
    words = np.zeros((blocks, max(map(len, coded)) // 2 + 8), np.uint16)
    for at, content in enumerate(coded):
        words[at, : len(content) // 2] = np.frombuffer(content, "<u2")
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code = np.zeros(blocks, np.uint64)
    for word in range(4):
        code = code << _WORD | words[:, word]
    used = np.full(blocks, 4)
    ids = np.zeros((length, blocks), np.uint32)
    last = before = np.zeros(blocks, np.uint32)
    by_share = np.repeat(np.arange(_IDS, dtype=np.uint16), model.ids)
    known, level, whole = np.uint32(MAX_ID), np.uint32(16), np.uint32(1 << _CASE_BITS)
    for step in range(length):
        first, second = _contexts(last, before, contexts)
        one, two = model.one.take(first), model.two.take(second)
        table = (two >> level) * np.uint32(_LEVELS) + (one >> level)
        only_one, rare = model.second.take(table), model.third.take(table)
        width >>= _SHARES
        target = np.minimum((code - low) // width, np.uint64((1 << 30) - 1)).astype(np.uint32)
        case = target >> _ID_SHIFT
        begin = np.where(case < only_one, np.uint32(0), only_one)
        size = np.where(case < only_one, only_one, rare - only_one) << _ID_SHIFT
        now = np.where(case < only_one, two, one) & known
        begin <<= _ID_SHIFT
        at = np.flatnonzero(case >= rare)
        start = rare[at]
        rest = whole - start
        start <<= _ID_SHIFT
        found = by_share.take((target[at] - start) // rest)
        now[at] = found
        begin[at] = start + rest * model.before.take(found)
        size[at] = rest * model.ids.take(found)
        low += begin * width
        width *= size
        while len(at := _narrow(low, width)):
            place = used[at]
            code[at] = code[at] << _WORD | words[at, place]
            used[at] = place + 1
            low[at] <<= _WORD
        ids[step] = now
        before, last = last, now
    return ids


def compress(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """A file of token ids, which must be below 65,536: a header, the model, then size, checksum and data of each block."""
    ids = np.asarray(ids)
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"token ids must be from 0 to {MAX_ID}")
    if not len(ids):
        return _HEADER.pack(MAGIC, block, 0, 0)
    # Two steps in front of each block stand for the ids before it.
    steps = np.zeros((block + 2, -(-len(ids) // block)), np.uint32)
    steps[2:] = np.pad(ids, (0, steps.shape[1] * block - len(ids))).reshape(-1, block).T
    size = 1 << min(max(len(ids).bit_length() - 5, 4), 16)
    contexts = tuple(x.ravel() for x in _contexts(steps[1:-1], steps[:-2], size))
    flat = steps[2:].ravel()
    model = _Model.learn(flat, contexts, size)
    # A row at a time, so that what is looked up stays in the processor's cache.
    shares = (
        _intervals(model, now, model.one.take(one), model.two.take(two))
        for now, one, two in zip(steps[2:], *(x.reshape(block, -1) for x in contexts))
    )
    coded = _encode_blocks(shares, block, steps.shape[1])
    packed = model.pack()
    index = np.array([(len(x), zlib.crc32(x)) for x in coded], "<u4")
    return _HEADER.pack(MAGIC, block, len(ids), len(packed)) + packed + index.tobytes() + b"".join(coded)


def decompress(content: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a file, or of its blocks from ``first`` up to ``last``; damage raises ValueError."""
    magic, block, total, size = _HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    blocks = -(-total // block)
    last = blocks if last is None else min(last, blocks)
    if first >= last:
        return np.zeros(0, np.uint32)
    begin = _HEADER.size + size
    index = np.frombuffer(content, "<u4", 2 * blocks, begin).reshape(-1, 2)
    ends = begin + index.nbytes + np.cumsum(index[:, 0], dtype=np.int64)
    coded = [content[end - size : end] for end, size in zip(ends[first:last].tolist(), index[first:last, 0].tolist())]
    for number, (own, (_, check)) in enumerate(zip(coded, index[first:last]), first):
        if zlib.crc32(own) != check:
            raise ValueError(f"block {number} is damaged")
    ids = _decode_blocks(coded, block, _Model.unpack(content[_HEADER.size : begin]))
    return ids.T.ravel()[: min(total, last * block) - first * block]
