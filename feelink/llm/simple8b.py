"""Simple-8b: variable numbers of small integers in 64-bit words.

The top four bits of a word select how its other sixty bits are divided.  Selectors 0 to 13 hold ``60 // width`` values
of ``width`` bits each, the first value lowest; the last word of a list is padded with zeros.  Selector 15 is the
escape: the low bits hold how many of the following words are raw 64-bit values, for values over 60 bits.
"""

from __future__ import annotations

import numpy as np

# Bits per value for selectors 0 to 13.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64)
COUNTS = (60 // WIDTHS).astype(np.int64)
ESCAPE = 15
_SELECTOR_SHIFT = np.uint64(60)
_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs most values when a word starts there (ESCAPE if none can)."""
    total = len(values)
    positions = np.arange(total)
    best = np.full(total, ESCAPE, dtype=np.uint8)
    for selector in range(len(WIDTHS) - 1, -1, -1):
        too_wide = (values >> WIDTHS[selector]) > 0
        next_wide = np.where(too_wide, positions, total)
        next_wide = np.minimum.accumulate(next_wide[::-1])[::-1]
        full = next_wide - positions >= COUNTS[selector]
        best[full | (next_wide == total)] = selector
        if not full.any():
            break  # runs of narrower values are shorter still
    return best


def encode(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers into 64-bit words."""
    values = np.asarray(values, dtype=np.uint64)
    total = len(values)
    if not total:
        return np.empty(0, dtype=np.uint64)
    best = _selectors(values)
    steps = np.append(COUNTS, [1, 1])[best].tolist()
    starts, at = [], 0
    while at < total:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = best[starts]
    escaped = chosen == ESCAPE
    # A run of escaped values shares one header word.
    opens = escaped & ~np.concatenate(([False], escaped[:-1]))
    places = np.arange(len(starts)) + np.cumsum(opens)
    words = np.zeros(len(starts) + int(opens.sum()), dtype=np.uint64)
    padded = np.concatenate((values, np.zeros(60, dtype=np.uint64)))
    for selector in np.unique(chosen[~escaped]):
        here = chosen == selector
        word = np.full(int(here.sum()), np.uint64(selector) << _SELECTOR_SHIFT, dtype=np.uint64)
        for slot in range(COUNTS[selector]):
            word |= padded[starts[here] + slot] << np.uint64(slot * int(WIDTHS[selector]))
        words[places[here]] = word
    if opens.any():
        words[places[escaped]] = values[starts[escaped]]
        runs = np.bincount(np.cumsum(opens)[escaped] - 1)
        words[places[opens] - 1] = (np.uint64(ESCAPE) << _SELECTOR_SHIFT) | runs.astype(np.uint64)
    return words


def decode(words: np.ndarray, total: int) -> np.ndarray:
    """The first ``total`` values packed in the words."""
    words = np.asarray(words, dtype=np.uint64)
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    at = 0
    headers = np.flatnonzero(selectors == ESCAPE)
    for header in headers.tolist():  # a raw value may look like a header, so they are taken in order
        if header >= at:
            at = header + 1 + int(words[header] & _PAYLOAD)
            raw[header + 1 : at] = True
            selectors[header] = -1
    counts = np.zeros(len(words), dtype=np.int64)
    packed = ~raw & (selectors >= 0)
    counts[packed] = COUNTS[selectors[packed]]
    counts[raw] = 1
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for selector in np.unique(selectors[packed]):
        here = packed & (selectors == selector)
        first, word = ends[here] - COUNTS[selector], words[here]
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for slot in range(COUNTS[selector]):
            out[first + slot] = (word >> np.uint64(slot * int(WIDTHS[selector]))) & mask
    out[ends[raw] - 1] = words[raw]
    return out[:total]
