"""Compression of token ids by an adaptive range coder that mixes contexts.

A block's ids are laid out in lanes that are coded side by side, one id each per step, with
one model for all. For each id the model offers what last followed the two ids before and
what last followed the one before. Whether one of them holds is coded with chances learnt
for how reliable both have been; any other id is coded by its frequency so far. The
decoder makes the same steps, so nothing but the code is stored. Every block starts anew.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 512
_PAIRS = 1 << 18
#: Frequencies follow the ids after so many steps, then after twice as many, up to the last.
_FIRST_COUNT = 4
_HEADER, _CHECKSUM = struct.Struct("<4sIIII"), struct.Struct("<I")
_MAGIC = b"TIDS"
_TOP, _BOTTOM, _STATE = np.uint64(1 << 40), np.uint64(1 << 24), np.uint64((1 << 56) - 1)
_WORD = np.uint64(16)


class _Model:
    def __init__(self, vocabulary: int, lanes: int):
        self.seen = np.ones(vocabulary, "int64")
        self.after_one, self.trust_one = np.zeros(vocabulary, "int64"), np.zeros(vocabulary, "int8")
        self.after_two, self.trust_two = np.zeros(_PAIRS, "int64"), np.zeros(_PAIRS, "int8")
        self.choices = np.ones((16, 3), "int64")
        self.one, self.two = np.zeros(lanes, "int64"), np.zeros(lanes, "int64")
        self.step, self.next_count, self.waiting = 0, _FIRST_COUNT, []
        self._count()

    def _count(self) -> None:
        if self.waiting:
            self.seen += 24 * np.bincount(np.concatenate(self.waiting), minlength=len(self.seen))
        if self.seen.sum() >= 1 << 24:
            self.seen = (self.seen + 1) // 2
        self.waiting = []
        self.below = np.concatenate([[0], np.cumsum(self.seen)])

    def offer(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The guesses from two ids and from one, and the bounds of the three choices per lane."""
        self.pair = (self.two * 40503 + self.one * 2654435) % _PAIRS
        self.cell = self.trust_two[self.pair] * 4 + self.trust_one[self.one]
        bounds = np.zeros((16, 4), "int64")
        np.cumsum(self.choices, axis=1, out=bounds[:, 1:])
        return self.after_two[self.pair], self.after_one[self.one], bounds[self.cell]

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.choices += 16 * np.bincount(self.cell * 3 + choice, minlength=48).reshape(16, 3)
        large = self.choices.sum(1) > 1 << 20
        self.choices[large] = (self.choices[large] + 1) // 2
        for guess, trust, at in ((self.after_two, self.trust_two, self.pair), (self.after_one, self.trust_one, self.one)):
            trust[at] = np.where(guess[at] == ids, np.minimum(trust[at] + 1, 3), 0)
            guess[at] = ids
        self.two, self.one = self.one, ids
        self.waiting.append(ids[choice == 2])
        self.step += 1
        if self.step == self.next_count:
            self.next_count += min(self.step, 64)
            self._count()


class _Lanes:
    """Bounds of each lane's code: 56 bits, of which settled ones leave 16 at a time."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, "uint64"), np.full(lanes, _STATE)

    def narrow(self, at: np.ndarray, begin: np.ndarray, size: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Takes the part ``begin`` to ``begin + size`` of ``total``; returns lanes with settled bits."""
        unit = self.range[at] // total.astype("uint64")
        self.low[at] += unit * begin.astype("uint64")
        self.range[at] = unit * size.astype("uint64")
        return self._settled(at)

    def _settled(self, at: np.ndarray) -> np.ndarray:
        low, width = self.low[at], self.range[at]
        same = (low ^ (low + width)) < _TOP
        small = ~same & (width < _BOTTOM)
        if small.any():  # gives up a little range, so that no carry can follow
            self.range[at[small]] = (~low[small] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
        return at[same | small]

    def shift(self, at: np.ndarray) -> np.ndarray:
        self.low[at] = (self.low[at] << _WORD) & _STATE
        self.range[at] <<= _WORD
        return self._settled(at)


def compress(ids: np.ndarray) -> bytes:
    """A block that holds the ids, any number of unsigned ones."""
    lanes = max(1, -(-len(ids) // STEPS))
    table = np.zeros(lanes * STEPS, "int64")
    table[: len(ids)] = ids
    table = table.reshape(lanes, STEPS).T
    vocabulary = int(table.max()) + 1
    model, code = _Model(vocabulary, lanes), _Lanes(lanes)
    every, lengths = np.arange(lanes), np.zeros(lanes, "int64")
    words = np.zeros((lanes, STEPS), "uint16")

    def write(at: np.ndarray) -> None:
        nonlocal words
        while len(at):
            if lengths.max() + 1 >= words.shape[1]:
                words = np.pad(words, ((0, 0), (0, STEPS)))
            words[at, lengths[at]] = code.low[at] >> np.uint64(40)
            lengths[at] += 1
            at = code.shift(at)

    for now in table if len(ids) else ():
        two, one, bounds = model.offer()
        choice = np.where(now == two, 0, np.where(now == one, 1, 2))
        begin = bounds[every, choice]
        write(code.narrow(every, begin, bounds[every, choice + 1] - begin, bounds[:, 3]))
        other = np.flatnonzero(choice == 2)
        begin = model.below[now[other]]
        write(code.narrow(other, begin, model.below[now[other] + 1] - begin, model.below[-1:]))
        model.learn(now, choice)
    for _ in range(4):
        words = np.pad(words, ((0, 0), (0, 1))) if lengths.max() + 1 >= words.shape[1] else words
        words[every, lengths] = code.low >> np.uint64(40)
        lengths += 1
        code.low = (code.low << _WORD) & _STATE
    body = lengths.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < lengths[:, None]].astype("<u2").tobytes()
    block = _HEADER.pack(_MAGIC, len(ids), vocabulary, lanes, len(body)) + body
    return block + _CHECKSUM.pack(zlib.crc32(block))


def expand(block: bytes) -> np.ndarray:
    """The ids of a block; damaged blocks raise ``ValueError``."""
    if len(block) < _HEADER.size + _CHECKSUM.size:
        raise ValueError("not a block of token ids")
    magic, count, vocabulary, lanes, size = _HEADER.unpack_from(block)
    body, checksum = block[_HEADER.size : -_CHECKSUM.size], block[-_CHECKSUM.size :]
    if magic != _MAGIC or len(body) != size or _CHECKSUM.pack(zlib.crc32(block[: -_CHECKSUM.size])) != checksum:
        raise ValueError("damaged block of token ids")
    lengths = np.frombuffer(body, "<u4", lanes).astype("int64")
    words = np.append(np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, "<u2")).astype("uint64")
    at_word = np.cumsum(lengths) - lengths
    model, code, every = _Model(vocabulary, lanes), _Lanes(lanes), np.arange(lanes)
    value = np.zeros(lanes, "uint64")
    for _ in range(3):
        value = value << _WORD | words[at_word]
        at_word += 1
    value = value << np.uint64(8) | words[at_word] >> np.uint64(8)

    def read(at: np.ndarray) -> None:
        while len(at):
            # Eight bits of the current word are in use already.
            fresh = (words[at_word[at]] & np.uint64(255)) << np.uint64(8) | words[at_word[at] + 1] >> np.uint64(8)
            value[at] = (value[at] << _WORD | fresh) & _STATE
            at_word[at] += 1
            at = code.shift(at)

    table = np.zeros((STEPS, lanes), "int64")
    for step in range(STEPS if count else 0):
        two, one, bounds = model.offer()
        part = ((value - code.low) // (code.range // bounds[:, 3].astype("uint64"))).astype("int64")
        choice = (part >= bounds[:, 1]).astype("int64") + (part >= bounds[:, 2])
        begin = bounds[every, choice]
        read(code.narrow(every, begin, bounds[every, choice + 1] - begin, bounds[:, 3]))
        now = np.where(choice == 0, two, one)
        other = np.flatnonzero(choice == 2)
        part = (value[other] - code.low[other]) // (code.range[other] // np.uint64(model.below[-1]))
        now[other] = np.searchsorted(model.below, part.astype("int64"), "right") - 1
        begin = model.below[now[other]]
        read(code.narrow(other, begin, model.below[now[other] + 1] - begin, model.below[-1:]))
        model.learn(now, choice)
        table[step] = now
    return table.T.reshape(-1)[:count].astype("<u4")
