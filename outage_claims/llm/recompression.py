"""Symbols for word sequences by recompression: equal stretches of words get equal symbols, wherever they stand.

A text starts as one symbol per word.  Every round first turns each run of one
symbol into a symbol of its own, and then joins pairs twice: a hash splits all
symbols into two classes, and a symbol of the first class joins a following one of
the second.  A symbol's name is a hash of its parts' names, so all tasks of a cluster
name alike and no dictionary is exchanged.

Whether a pair forms depends only on the symbols beside it.  ``parse`` carries
along which words that are (the symbol's surroundings), so a symbol whose
surroundings lie inside a repeated passage is there in every copy.  Each window of
``width`` words takes one such symbol; equal windows take equal ones.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

# Rounds that windows of some ten words need; symbols of later ones seldom fit into them.
ROUNDS = 1
# Bytes hashed and words parsed at a time.
BYTES = 1 << 17
WORDS = 1 << 19

SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def _powers(lane: int, n: int) -> np.ndarray:
    """Powers of a multiplier and of its inverse, so that equal parts hash alike at any place."""
    out = np.empty((2, n + 1), np.uint64)
    out[:, 0] = 1
    out[0, 1:], out[1, 1:] = _MULTIPLIERS[lane], pow(_MULTIPLIERS[lane], -1, 1 << 64)
    return np.multiply.accumulate(out, axis=1)


_POWERS = [_powers(lane, WORDS) for lane in (0, 1)]


class Sums:
    """Hashes of any part of a sequence, from running sums."""

    def __init__(self, values: np.ndarray, lane: int):
        """``lane`` (0 or 1) picks one of two independent hashes."""
        up, self.down = _POWERS[lane] if len(values) <= WORDS else _powers(lane, len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent names for every word of the texts (2 x words, none is 0), and the number of words of each text."""
    data = b" ".join([*texts, b""])
    names, starts, begin = [], [], 0
    while begin < len(data):
        cut = SPACE.search(data, min(begin + BYTES, len(data) - 1))
        part = np.frombuffer(data, np.uint8)[begin : cut.end()]
        blank = np.concatenate([[True], (part == 0x20) | ((part >= 0x09) & (part <= 0x0D))])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        first, last = edges[::2], edges[1::2]
        letters = part.astype(np.uint64)
        names.append(np.stack([np.maximum(Sums(letters, lane).of(first, last), 1) for lane in (0, 1)]))
        starts.append(first + begin)
        begin = cut.end()
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate([np.empty((2, 0), np.uint64), *names], axis=1), np.diff(
        np.searchsorted(np.concatenate([[], *starts]), ends), prepend=0)


class Symbols(NamedTuple):
    name: np.ndarray
    first: np.ndarray  # of the surroundings
    end: np.ndarray


def parse(names: np.ndarray, rounds: int = ROUNDS) -> list[Symbols]:
    """The pairs joined in each round.  Zeros in ``names`` part texts and stand at both ends; they join nothing."""
    first = np.arange(len(names))
    end = first + 1
    found = []
    for number in range(rounds):
        names, first, end = _runs(names, first, end)
        for classes in range(2):
            # A symbol that stays alone has seen the one beside it that it could have joined.
            text = names != 0
            second = (mixed(names + np.uint64(2 * number + classes + 1)) & np.uint64(1)).astype(bool)
            starts, closes = text & ~second, text & second
            joins = np.concatenate([starts[:-1] & closes[1:], [False]])
            left = np.flatnonzero(np.concatenate([[True], ~joins[:-1]]))
            joins = joins[left]
            right, beside = np.minimum(left + 1, len(names) - 1), np.maximum(left - 1, 0)
            alone = names[left]
            pair = mixed(mixed(alone[joins]) + names[right[joins]])
            end = np.where(starts[left], end[right], end[left])
            first = np.where(closes[left], first[beside], first[left])
            names = alone
            names[joins] = pair
            found.append(Symbols(pair, first[joins], end[joins]))
    return found


def _runs(names: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of one symbol as one symbol.  That a run ends is seen at the symbols beside it."""
    starts = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (names[1:] == 0)]))
    size = np.diff(starts, append=len(names))
    last = starts + size - 1
    name = names[starts]
    text = name != 0
    before, after = np.maximum(starts - 1, 0), np.minimum(last + 1, len(names) - 1)
    long = np.flatnonzero(size > 1)
    name[long] = mixed(name[long] + size[long].astype(np.uint64) * np.uint64(_MULTIPLIERS[0]))
    return name, np.where(text, first[before], first[starts]), np.where(text, end[after], end[last])


class Stretches(NamedTuple):
    """Neighbouring windows that take the same symbol."""

    start: np.ndarray  # of the first window
    size: np.ndarray  # number of windows, at most the width
    symbol: np.ndarray
    content: np.ndarray  # a hash of all words in the stretch


def stretches(names: np.ndarray, width: int, rounds: int = ROUNDS) -> Stretches:
    """The stretches of texts given as the names of their words (2 x words, zeros between texts and at both ends).

    A window takes the symbol joined first, then that of the smallest hash, then
    the leftmost.  A window that has none is a symbol itself; in a run of one word,
    up to ``width`` such windows are one stretch.
    """
    n = len(names[0]) - width + 1
    if n <= 0:
        return Stretches(*np.empty((4, 0), np.int64))
    none = np.uint64((1 << 64) - 1)
    taken = np.full(n, none)
    levels = parse(names[0], rounds)
    for level, symbols in enumerate(levels):
        order = (mixed(symbols.name + np.uint64(level)) >> np.uint64(4)) & ~np.uint64((1 << 24) - 1)
        order |= np.arange(len(order), dtype=np.uint64) | np.uint64(level << 60)
        for shift in range(width):
            start = symbols.first - shift
            inside = np.flatnonzero((start >= 0) & (start < n) & (symbols.end <= start + width))
            np.minimum.at(taken, start[inside], order[inside])
    borders = np.cumsum(np.concatenate([[0], names[0] == 0]))
    whole = borders[width:] == borders[:-width]
    alike = np.cumsum(np.concatenate([[0], names[0][1:] == names[0][:-1]]))
    run = np.concatenate([[False], alike[width:] - alike[:-width] == width]) & (taken == none)
    place = np.arange(n)
    run &= (place - np.maximum.accumulate(np.where(run, 0, place))) % width != 0
    new = np.concatenate([[True], (taken[1:] != taken[:-1]) | ~whole[:-1]]) | ((taken == none) & ~run)
    start = np.flatnonzero(new & whole)
    size = np.diff(np.flatnonzero(np.concatenate([new | ~whole, [True]])))[whole[np.flatnonzero(new | ~whole)]]
    level = (taken[start] >> np.uint64(60)).astype(np.int64)
    at = (taken[start] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first, end = start.copy(), start + width
    for number, symbols in enumerate(levels):
        of = np.flatnonzero((level == number) & (taken[start] != none))
        first[of], end[of] = symbols.first[at[of]], symbols.end[at[of]]
    symbol = Sums(names[0], 0).of(first, end)
    content = Sums(names[1], 1).of(start, start + size + width - 1)
    return Stretches(start, size, symbol.view(np.int64), content.view(np.int64))
