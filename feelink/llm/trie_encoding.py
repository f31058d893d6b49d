"""Byte-pair encoding and decoding that works out each shared word beginning once.

In byte-pair encoding, the tokens of a word beginning end in one last token, and everything before it is the encoding of
a shorter beginning.  So one state, the last token, is enough for every node of the trie of all words.  Sorted words
visit that trie depth first, with the states from its root to the present node on a stack.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.llm.chunks import (
    Remembered,
    SpacedPieces,
    byte_alphabet,
    pieces_between,
    read_vocabulary,
    special_pattern,
    special_tokens,
    tokenizer_file,
)

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def normalize(text: str) -> str:
    """Composed and lower-case form; letters are lowered one by one, without rules for word endings."""
    if text.isascii():
        return text.lower()
    return "".join(map(str.lower, unicodedata.normalize("NFC", text)))


class PairMerges:
    """The merges of a vocabulary, and whether two neighbouring tokens survive them."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.longest = max(map(len, self.ids))
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.rank = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.parts = {self.ids[left + right]: (self.ids[left], self.ids[right]) for left, right in pairs}
        self.made = {token: self.rank[parts] for token, parts in self.parts.items()}
        self.whole = Remembered(self._is_whole)
        self.apart = Remembered(lambda pair: self.stay_apart(*pair, math.inf))

    def stay_apart(self, left: int, right: int, until: float) -> bool:
        """Whether merges before rank ``until`` keep the border between two tokens.

        The merges that made the tokens are undone, latest first.  At each step the symbols at the border would have
        been joined if their own merge came before those that took them; of equal merges the leftmost comes first.
        """
        left_taken = right_taken = until
        while True:
            joined = self.rank.get((left, right))
            if joined is not None and joined < left_taken and joined <= right_taken:
                return False
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made == right_made == -1:
                return True
            if left_made > right_made:
                left_taken, left = left_made, self.parts[left][1]
            else:
                right_taken, right = right_made, self.parts[right][0]

    def _is_whole(self, token: int) -> bool:
        """Whether encoding the text of a token gives just that token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.whole[left] and self.whole[right] and self.stay_apart(left, right, self.made[token])


class TrieEncoder:
    """Encodes texts under a vocabulary whose words end in a marked symbol."""

    def __init__(self, path: str):
        model = read_vocabulary(path)["model"]
        self.merges = PairMerges(model)
        self.end = model["end_of_word_suffix"]
        self.symbols = dict(enumerate(byte_alphabet()))
        self.special_ids = special_tokens(path)
        self.special = special_pattern(path)
        self.names = {id_: token for token, id_ in {**model["vocab"], **self.special_ids}.items()}
        self.words = Remembered(lambda word: self.encode_words([word])[word])
        self.pieces = SpacedPieces(self.encode_stretch)

    def _last_token(self, symbols: str, at: int, states: list[tuple[int, int]], mark: str = "") -> tuple[int, int]:
        """The last token of the first ``at`` symbols of a word, and where it starts."""
        ids, whole, apart = self.merges.ids, self.merges.whole, self.merges.apart
        for start in range(max(0, at - self.merges.longest), at):
            token = ids.get(symbols[start:at] + mark)
            if token is not None and whole[token] and (start == 0 or apart[states[start][0], token]):
                return token, start
        raise ValueError("the vocabulary lacks a single symbol")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Little-endian 32-bit token ids of distinct words."""
        encoded, before, states = {}, "", [(-1, 0)]
        for symbols, word in sorted((word.encode().decode("latin-1").translate(self.symbols), word) for word in words):
            shared, most = 0, min(len(before), len(symbols) - 1, len(states) - 1)
            while shared < most and before[shared] == symbols[shared]:
                shared += 1
            del states[shared + 1 :]
            for at in range(shared + 1, len(symbols)):
                states.append(self._last_token(symbols, at, states))
            # The last symbol of a word is marked, so this state belongs to no longer word.
            token, start = self._last_token(symbols, len(symbols), states, self.end)
            ids = [token]
            while start:
                token, start = states[start]
                ids.append(token)
            encoded[word] = np.array(ids[::-1], dtype="<u4").tobytes()
            before = symbols
        return encoded

    def learn(self, texts: list[str]) -> None:
        """Encode all words of the texts that are not known yet, in one walk over their trie."""
        pieces = set()
        for text in texts:
            pieces.update(text.split(" "))
        pieces.difference_update(self.pieces.table)
        new = set()
        for piece in pieces:
            new.update(WORDS.findall(normalize(piece)))
        new.difference_update(self.words)
        if len(self.words) + len(new) > self.words.limit:
            self.words.clear()
        self.words.update(self.encode_words(new))

    def encode_stretch(self, stretch: str) -> bytes:
        if self.special.search(stretch) is None:
            return b"".join(map(self.words.__getitem__, WORDS.findall(normalize(stretch))))
        return b"".join(
            self.special_ids[part].to_bytes(4, "little")
            if special
            else b"".join(map(self.words.__getitem__, WORDS.findall(normalize(part))))
            for part, special in pieces_between(self.special, stretch)
        )

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(self.pieces.of(text)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the vocabulary that the ids stand for, separated by spaces."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encoded_digests(text: Column, tokenizer_path: str) -> Column:
    """Token count of a text, and digests of its ids and of the text they decode to, in one struct column."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        encoder, values = _encoder(tokenizer_path), [value or "" for value in texts.to_pylist()]
        encoder.learn(values)
        counts, of_ids, of_texts = [], [], []
        for value in values:
            ids = encoder.encode(value)
            counts.append(len(ids))
            of_ids.append(sha256(ids).hexdigest())
            of_texts.append(sha256(encoder.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digests(text)


def encode_text(text: Column, tokenizer_path: str) -> Column:
    """Token ids of a text as an array column; a null text has none.

    Special strings inside the text become their special tokens; no begin or end token is added, nothing is cut off.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, values = _encoder(tokenizer_path), [value or "" for value in texts.to_pylist()]
        encoder.learn(values)
        return pa.array([encoder.encode(value).tolist() for value in values], pa.list_(pa.int32()))

    return encode(text)


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The text that token ids decode to: their tokens as the vocabulary writes them, separated by spaces."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_path)
        return pa.array([encoder.decode(np.array(one or [], dtype=np.int64)) for one in lists.to_pylist()], pa.string())

    return decode(ids)


def encoding_report(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: token count and digests of the ids and of the decoded text."""
    encoded = encoded_digests(F.col(text_col), tokenizer_path).alias("encoded")
    return documents.select(F.col(id_col).alias("doc_id"), encoded).select("doc_id", "encoded.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-end vocabulary, decode it again, and report digests of both."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoding_report(documents, tokenizer_file("word_bpe_49k.json"))
