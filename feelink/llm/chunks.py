"""Per-word results of a tokenizer, remembered by each Python worker.

Tokenizers that split text into words before merging bytes give a word the same tokens wherever it stands.  A text is
cut at its single spaces, each piece is looked up, and only pieces not seen before are worked out.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import regex

# Pieces a worker remembers before it starts afresh; it bounds memory and never changes a result.
REMEMBERED_PIECES = 600_000

# How byte-level vocabularies split text into words: English contractions, letters, numbers, other signs, white space.
BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> dict:
    """The parsed tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def special_tokens(path: str) -> dict[str, int]:
    """Strings that stand for one token wherever they occur in a text, with their ids."""
    return {token["content"]: token["id"] for token in read_vocabulary(path)["added_tokens"]}


def special_pattern(path: str) -> regex.Pattern:
    """Matches the special strings; splitting by it keeps them, at odd positions."""
    return regex.compile("(" + "|".join(map(regex.escape, special_tokens(path))) + ")")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class Remembered(dict):
    """A table that works out missing entries and starts afresh when it is full."""

    def __init__(self, compute: Callable, limit: int = REMEMBERED_PIECES):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class _NotAlone(Exception):
    """White space around a piece makes its tokens depend on its neighbours."""


class SpacedPieces:
    """Results for the pieces between the spaces of a text.

    ``compute`` gives the result for any stretch of text.  A single space always opens a new word, so the result for
    a text is that of its first piece followed by those of the others, each with its leading space.  Where more white
    space stands next to a space, the whole text is handed to ``compute`` instead.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = REMEMBERED_PIECES):
        self.compute = compute
        self.table = Remembered(self._piece, limit)

    def _piece(self, piece: str):
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _NotAlone
        return self.compute(" " + piece)

    def of(self, text: str) -> list:
        first, *others = text.split(" ")
        if others and not first[-1:].isspace():
            try:
                return [self.compute(first), *map(self.table.__getitem__, others)]
            except _NotAlone:
                pass
        return [self.compute(text)]


def pieces_between(pattern: regex.Pattern, text: str) -> Iterator[tuple[str, bool]]:
    """Stretches of text and the special strings between them, with a flag for the latter."""
    for position, stretch in enumerate(pattern.split(text)):
        if stretch:
            yield stretch, position % 2 == 1
