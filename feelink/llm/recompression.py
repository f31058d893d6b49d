"""A run-length grammar of a sequence, and longest common extensions read from it.

The sequence is compressed in turns.  Block compression replaces each stretch of one symbol by a new symbol; pair
compression splits the alphabet in two halves and replaces each symbol of the first half that stands before one of the second.
Equal stretches are thereby replaced alike but for their edges, so two places can be compared from level to level:
a few symbols on each level tell how far they agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    """Symbols of one level, closed by -1, and how they group into the symbols of the next level.

    For each symbol, ``parent`` is the symbol above it, ``first`` tells whether it opens that one, and ``left`` counts the
    symbols from it to the end of that one.  ``begin`` tells where each symbol above starts here.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    left: np.ndarray
    begin: np.ndarray
    is_block: bool


def _level(symbols: np.ndarray, sizes: np.ndarray, is_block: bool) -> Level:
    begin = np.concatenate(([0], np.cumsum(sizes)))
    parent = np.repeat(np.arange(len(sizes)), sizes)
    left = begin[parent + 1] - np.arange(len(symbols))
    first = np.zeros(len(symbols) + 1, dtype=bool)
    first[begin] = True
    return Level(np.append(symbols, -1), np.append(parent, len(sizes)), first, np.append(left, 0), begin, is_block)


class Grammar:
    """The levels of a sequence of non-negative integers, for comparing its places forwards or backwards."""

    def __init__(self, symbols: np.ndarray):
        self.length = len(symbols)
        steps, draw = [], np.random.default_rng(len(symbols))
        while len(symbols) > 1:
            starts = np.concatenate(([0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1))
            if len(starts) < len(symbols):
                sizes = np.diff(starts, append=len(symbols))
                steps.append((symbols, sizes, True))
                symbols = pd.factorize(symbols[starts] * (sizes.max() + 1) + sizes)[0]
            # The top bit of a random multiple puts each symbol into one half of the alphabet.
            second_half = (symbols + 1).astype(np.uint64) * draw.integers(1 << 64, dtype=np.uint64) >> np.uint64(63) == 1
            joins = ~second_half[:-1] & second_half[1:]
            if joins.any():
                starts = np.flatnonzero(np.concatenate(([True], ~joins)))
                sizes = np.diff(starts, append=len(symbols))
                steps.append((symbols, sizes, False))
                follower = np.where(sizes == 2, np.append(symbols, 0)[starts + 1] + 1, 0)
                symbols = pd.factorize(symbols[starts] * (symbols.max() + 2) + follower)[0]
        self.forwards = [_level(*step) for step in steps]
        self.backwards = [_level(symbols[::-1], sizes[::-1], is_block) for symbols, sizes, is_block in steps]

    def common_after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols from each two different places on are equal."""
        return _common(self.forwards, one, other)

    def common_before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols before each two different places are equal."""
        return _common(self.backwards, self.length - one, self.length - other)


def _common(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of equal symbols from two places on, for many pairs of places at once.

    On the way up, each level steps to the next place where both sides open a symbol above.  Where the sides differ they turn
    and go down again: below two different symbols, each level has at most one symbol or block left that they share.
    """
    a, b = one.copy(), other.copy()
    turned = np.full(len(a), len(levels))  # the level on which the two sides were found to differ
    rising = np.arange(len(a))
    for number, level in enumerate(levels):
        x, y = a[rising], b[rising]
        inside = ~(level.first[x] & level.first[y])
        same = level.symbols[x] == level.symbols[y]
        left_x, left_y = level.left[x], level.left[y]
        step = np.where(inside & same, np.minimum(left_x, left_y), 0)
        x, y = x + step, y + step
        differ = inside & ~(same & (left_x == left_y))
        a[rising], b[rising] = np.where(differ, x, level.parent[x]), np.where(differ, y, level.parent[y])
        turned[rising[differ]] = number
        rising = rising[~differ]
    for number, level in reversed(list(enumerate(levels))):
        falling = np.flatnonzero(turned > number)
        x, y = level.begin[a[falling]], level.begin[b[falling]]
        shared = np.minimum(level.left[x], level.left[y]) if level.is_block else 1
        step = np.where(level.symbols[x] == level.symbols[y], shared, 0)
        a[falling], b[falling] = x + step, y + step
    return a - one
