"""Lossless coding of token ids: context mixing and a range coder, in blocks.

A block's ids are dealt to lanes, runs of equal length that are coded side by
side, so that one numpy operation serves one id of every lane.  For each id,
the ids last seen after the same two ids (order 2) and after the same one id
(order 1) are predicted.  How far each is trusted, against each other and the
id counts of the block (order 0), follows from how often predictions of the
same standing were right.  The mix drives a range coder.  Every block starts
afresh and carries a checksum, so it can be read, or found damaged, alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

MAGIC = b"IDS1"
BLOCK_IDS = 1 << 20
MOST_LANES = 4096

_TOTAL = 1 << 16
_REFRESH = 8
_TRUST = 16
_HEAD = struct.Struct("<4sIIII")
# The trust that follows each trust after a wrong prediction, then after a right one.
_NEXT_TRUST = np.array([*(t >> 1 for t in range(_TRUST)), *(min(t + 1, _TRUST - 1) for t in range(_TRUST))], np.int32)


class _Mix:
    """What coder and decoder know before each step; both update it with the same ids.

    An entry of ``after_two`` and ``after_one`` is the predicted id and, in its
    last four bits, how far it is trusted.
    """

    def __init__(self, lanes: int, high_values: int):
        self.after_two = np.zeros(1 << 18, dtype=np.int32)
        self.after_one = np.zeros(high_values << 8, dtype=np.int32)
        self.outcomes = np.ones((_TRUST * _TRUST, 3))
        self.high = np.ones((1, high_values))
        self.low = np.full((high_values, 256), 0.05)
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        self.step = 0
        self.coded: list[np.ndarray] = []
        self.missed: list[np.ndarray] = []

    def predict(self) -> None:
        if self.step % _REFRESH == 0:
            self._count()
            self.outcome_cdf, self.high_cdf, self.low_cdf = map(_Frequencies, (self.outcomes, self.high, self.low))
        self.step += 1
        self.slot = (self.before * 0x9E3779B1 ^ self.last * 0x85EBCA77) >> 7 & (1 << 18) - 1
        self.entry_two, self.entry_one = self.after_two[self.slot], self.after_one[self.last]
        self.two, self.one = self.entry_two >> 4, self.entry_one >> 4
        self.trust_two, self.trust_one = self.entry_two & 15, self.entry_one & 15
        self.standing = (self.trust_two * (3 * _TRUST) + self.trust_one * 3).astype(np.int64)

    def _count(self) -> None:
        """Add what was coded since the frequencies were last made."""
        if self.coded:
            self.outcomes += np.bincount(np.concatenate(self.coded), minlength=self.outcomes.size).reshape(-1, 3)
            missed = np.concatenate(self.missed)
            np.add.at(self.low.reshape(-1), missed, 1.0)
            self.high[0] += np.bincount(missed >> 8, minlength=self.high.shape[1])
            self.coded, self.missed = [], []

    def update(self, ids: np.ndarray, coded: np.ndarray, missed: np.ndarray) -> None:
        """``coded`` is each lane's standing and outcome, ``missed`` the ids that were not predicted."""
        self.coded.append(coded)
        self.missed.append(missed)
        now = ids.astype(np.int32)
        for after, at, trust, guess in (
            (self.after_two, self.slot, self.trust_two, self.two),
            (self.after_one, self.last, self.trust_one, self.one),
        ):
            # Products select without branches, which are slow where outcomes are hard to foresee.
            other = now - guess
            right = other == 0
            after[at] = (guess + other * (trust < 4)) << 4 | _NEXT_TRUST.take(trust + right * np.int32(_TRUST))
        self.before, self.last = self.last, ids


class _Frequencies:
    """Whole frequencies of each row's values, at least 1 each, that add up to the coder's total.

    ``begin`` and ``size`` say where a value's share begins and how large it is; a value's place is row * values + value.
    """

    def __init__(self, weights: np.ndarray):
        n = weights.shape[1]
        sums = np.cumsum(weights, axis=1)
        sums *= (_TOTAL - n) / sums[:, -1:]
        ends = sums.astype(np.int32)
        ends += np.arange(1, n + 1, dtype=np.int32)
        ends[:, -1] = _TOTAL
        begin = np.zeros_like(ends)
        begin[:, 1:] = ends[:, :-1]
        ends -= begin
        self.begin, self.size = begin.ravel(), ends.ravel()


class _Encoder:
    """Range coders side by side: each lane's interval is ``low`` and ``width``; finished 16-bit words leave it."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.int64), np.full(lanes, (1 << 48) - 1, np.int64)
        self.words: list[tuple[np.ndarray, np.ndarray]] = []

    def put(self, lanes: np.ndarray | None, *values: tuple[_Frequencies, np.ndarray]) -> None:
        """Code values of these lanes, or of all, one after the other."""
        low, width = (self.low, self.width) if lanes is None else (self.low[lanes], self.width[lanes])
        for frequencies, place in values:
            unit = width >> 16
            low += frequencies.begin[place] * unit
            width = frequencies.size[place] * unit
            full = np.flatnonzero(width < 1 << 32)
            part = low[full]
            self.words.append(((full if lanes is None else lanes[full]).astype(np.uint16), (part >> 32).astype(np.int32)))
            low[full] = (part & 0xFFFFFFFF) << 16
            width[full] <<= 16
        if lanes is None:
            self.width = width
        else:
            self.low[lanes], self.width[lanes] = low, width

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words per lane, and the words of all lanes one after the other."""
        n = len(self.low)
        for shift in (32, 16, 0):
            part = self.low >> shift
            self.words.append((np.arange(n, dtype=np.uint16), (part if shift == 32 else part & 0xFFFF).astype(np.int32)))
        lane, word = (np.concatenate(x) for x in zip(*self.words, strict=True))
        order = np.argsort(lane, kind="stable")
        counts = np.bincount(lane, minlength=n)
        word, starts = word[order], np.cumsum(counts) - counts
        carry = np.zeros(n, dtype=np.int64)
        for back in range(1, int(counts.max()) + 1):
            here = np.flatnonzero(counts >= back)
            at = starts[here] + counts[here] - back
            total = word[at] + carry[here]
            word[at], carry[here] = total & 0xFFFF, total >> 16
        return counts, word.astype("<u2")


class _Decoder:
    def __init__(self, counts: np.ndarray, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(4, words.dtype)])
        self.at = np.cumsum(counts) - counts
        self.code = np.zeros(len(counts), np.int64)
        self.width = np.full(len(counts), (1 << 48) - 1, np.int64)
        for _ in range(3):
            self.code = self.code << 16 | self.words[self.at]
            self.at += 1

    def take(self, lanes: np.ndarray | None, *finders: Callable[[np.ndarray], tuple[_Frequencies, np.ndarray]]) -> np.ndarray:
        """The places of the next values of these lanes, or of all; the last of them if there are several finders.

        A finder gets where each lane's code lies in its interval, of
        ``_TOTAL`` parts.  Doubles hold both numbers exactly.
        """
        every = lanes is None
        code, width, at = (x if every else x[lanes] for x in (self.code, self.width, self.at))
        for find in finders:
            unit = width >> 16
            frequencies, place = find(np.minimum((code / unit).astype(np.int64), _TOTAL - 1))
            code = code - frequencies.begin[place] * unit
            width = frequencies.size[place] * unit
            more = np.flatnonzero(width < 1 << 32)
            code[more] = code[more] << 16 | self.words[at[more]]
            width[more] <<= 16
            at[more] += 1
        if every:
            self.code, self.width = code, width
        else:
            self.code[lanes], self.width[lanes], self.at[lanes] = code, width, at
        return place


def _find_low(begin: np.ndarray, high: np.ndarray, aim: np.ndarray) -> np.ndarray:
    """For each row ``high``, the place of the last of its 256 values that begins not above the aim.

    Of every 16th value, then of the 16 from there on, those that begin not above it are counted.
    """
    at, aim = high, aim.astype(np.int32)[:, None]
    for begins in (begin[::16].reshape(-1, 16), begin.reshape(-1, 16)):
        below = np.bitwise_count((begins.take(at, axis=0) <= aim).view(np.uint64))
        at = at * 16 + (below[:, 0] + below[:, 1]) - 1
    return at


def encode_block(ids: np.ndarray) -> bytes:
    """One block: its ids, at most :data:`BLOCK_IDS` of them, each below 2**24."""
    lanes = int(min(MOST_LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    high_values = int(ids.max(initial=0) >> 8) + 1
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, coder = _Mix(lanes, high_values), _Encoder(lanes)
    for now in grid:
        model.predict()
        new = now != model.two
        coded = model.standing + new + (new & (now != model.one))
        coder.put(None, (model.outcome_cdf, coded))
        missed = np.flatnonzero(coded - model.standing == 2)
        ids_missed = now[missed]
        coder.put(missed, (model.high_cdf, ids_missed >> 8), (model.low_cdf, ids_missed))
        model.update(now, coded, ids_missed)
    counts, words = coder.finish()
    body = counts.astype("<u4").tobytes() + words.tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEAD.pack(MAGIC, len(ids), high_values << 13 | lanes, len(body), check) + body


def decode_block(read) -> np.ndarray | None:
    """The ids of the next block of ``read(n)``, or None at the end; a damaged block is an error."""
    head = read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or head[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, n, shape, size, check = _HEAD.unpack(head)
    lanes, high_values = shape & (1 << 13) - 1, shape >> 13
    body = read(size)
    if len(body) != size:
        raise ValueError("a block of token ids is cut short")
    counts = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    model, coder = _Mix(lanes, high_values), _Decoder(counts, np.frombuffer(body, "<u2", offset=4 * lanes))
    grid = np.empty((-(-n // lanes), lanes), dtype="<u4")
    high = high_at = np.zeros(0, dtype=np.int64)

    def find_outcome(aim: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        begin, at = model.outcome_cdf.begin, model.standing
        return model.outcome_cdf, at + (begin[at + 1] <= aim) + (begin[at + 2] <= aim)

    def find_high(aim: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        nonlocal high
        high = high_at[aim]
        return model.high_cdf, high

    def find_low(aim: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        return model.low_cdf, _find_low(model.low_cdf.begin, high, aim)

    for step in range(len(grid)):
        model.predict()
        if step % _REFRESH == 0:
            high_at = np.repeat(np.arange(high_values), model.high_cdf.size)
        coded = coder.take(None, find_outcome)
        outcome = coded - model.standing
        now = (model.one + (model.two - model.one) * (outcome == 0)).astype(np.int64)
        missed = np.flatnonzero(outcome == 2)
        ids_missed = coder.take(missed, find_high, find_low)
        now[missed] = ids_missed
        model.update(now, coded, ids_missed)
        grid[step] = now
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids fails its checksum")
    return ids
