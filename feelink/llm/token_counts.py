"""Token counts by byte-pair merging with a heap over a linked list.

The symbols of a word form a doubly linked list, and a heap holds its adjacent pairs by merge rank.  Popping the lowest
pair joins two symbols and offers the pairs that the joined symbol forms with its neighbours.  The count is the number
of initial symbols less the number of merges; token ids are never produced.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.llm.chunks import (
    BYTE_LEVEL_WORDS,
    Remembered,
    SpacedPieces,
    byte_alphabet,
    pieces_between,
    read_vocabulary,
    special_pattern,
    tokenizer_file,
)

CONTEXT_TOKENS = 512


class MergeCounter:
    """Counts the tokens of texts under a byte-level vocabulary."""

    def __init__(self, path: str):
        model = read_vocabulary(path)["model"]
        ids = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.joined = [ids[left + right] for left, right in pairs]
        self.byte_ids = [ids[symbol] for symbol in byte_alphabet()]
        self.special = special_pattern(path)
        self.words = Remembered(self.count_word)
        self.pieces = SpacedPieces(self.count_stretch)

    def count_word(self, word: str) -> int:
        symbols = [self.byte_ids[byte] for byte in word.encode()]
        total = len(symbols)
        ranks, joined = self.ranks, self.joined
        after, before = list(range(1, total + 1)), list(range(-1, total - 1))
        heap = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            rank, at = heappop(heap)
            right = after[at]
            if right >= total or ranks.get((symbols[at], symbols[right])) != rank:
                continue  # one of the two symbols has been joined to another since
            symbols[at], symbols[right] = joined[rank], -1
            merges += 1
            after[at] = following = after[right]
            if following < total:
                before[following] = at
                if (new := ranks.get((symbols[at], symbols[following]))) is not None:
                    heappush(heap, (new, at))
            if (previous := before[at]) >= 0 and (new := ranks.get((symbols[previous], symbols[at]))) is not None:
                heappush(heap, (new, previous))
        return total - merges

    def count_stretch(self, stretch: str) -> int:
        if self.special.search(stretch) is None:
            return sum(map(self.words.__getitem__, BYTE_LEVEL_WORDS.findall(stretch)))
        return sum(
            1 if special else sum(map(self.words.__getitem__, BYTE_LEVEL_WORDS.findall(part)))
            for part, special in pieces_between(self.special, stretch)
        )

    def count(self, text: str) -> int:
        return sum(self.pieces.of(text))


@lru_cache(maxsize=2)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text under a byte-level vocabulary file, a null text counting as empty.

    Special strings inside the text count as one token each; no begin or end token is added, nothing is cut off.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_path)
        return pa.array([counter.count(value or "") for value in texts.to_pylist()], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
