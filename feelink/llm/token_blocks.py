"""Token ids of a corpus, packed in blocks that can be read from any document.

A stored corpus is a folder of Parquet files in document order.  Each row is one block of whole documents: its place
among the blocks of its file, the ids of its documents, the number of token ids of each, and all those ids packed with
Simple-8b.  Spark's writer commits the files, so they can lie in any store that Spark reaches and a lost executor's
blocks are written again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelink.llm import simple8b
from feelink.llm.chunks import (
    BYTE_LEVEL_WORDS,
    Remembered,
    SpacedPieces,
    byte_alphabet,
    pieces_between,
    special_pattern,
    special_tokens,
    tokenizer_file,
)
from feelink.session import new_run_dir

# Token ids per block, exceeded only by the last document of a block.
BLOCK_TOKENS = 1 << 18

BLOCK_SCHEMA = "part long, block long, first_token long, doc_ids array<long>, lengths array<long>, words binary"
TOKENS_SCHEMA = "doc_id long, start long, ids binary"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, each word encoded once by the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model
        self.symbols = dict(enumerate(byte_alphabet()))
        self.special_ids = special_tokens(path)
        self.special = special_pattern(path)
        self.words = Remembered(self.encode_word)
        self.pieces = SpacedPieces(self.encode_stretch)

    def encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(symbols)])

    def encode_stretch(self, stretch: str) -> bytes:
        if self.special.search(stretch) is None:
            return b"".join(map(self.words.__getitem__, BYTE_LEVEL_WORDS.findall(stretch)))
        return b"".join(
            self.special_ids[part].to_bytes(4, "little")
            if special
            else b"".join(map(self.words.__getitem__, BYTE_LEVEL_WORDS.findall(part)))
            for part, special in pieces_between(self.special, stretch)
        )

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces.of(text))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _pack_documents(tokenizer_path: str, end_token: int | None):
    end = b"" if end_token is None else end_token.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        block = first_token = tokens = 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), dtype="<u4")
            lengths = [len(one) // 4 for one in encoded]
            values = [part, block, first_token, doc_ids, lengths, simple8b.encode(ids).astype("<u8").tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(_BLOCK_ARROW.names, values))], schema=_BLOCK_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text or "") + end)
                tokens += len(encoded[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield row()
                    block, first_token, tokens = block + 1, first_token + tokens, 0
                    doc_ids, encoded = [], []
        if doc_ids:
            yield row()

    return pack


_BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int64()),
        ("block", pa.int64()),
        ("first_token", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("words", pa.binary()),
    ]
)


def write_token_blocks(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_token: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode whole texts and store them in ascending id order.

    Documents without an id come first, those that share an id stand together in text order.  A null text is empty and
    holds only the end token, if one is given.
    """
    ordered = (
        documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_pack_documents(tokenizer_path, end_token), BLOCK_SCHEMA).write.mode("error").parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, doc_ids, lengths, words in zip(*(column.to_pylist() for column in batch.columns)):
            ids = simple8b.decode(np.frombuffer(words, dtype="<u8"), sum(lengths)).astype("<u4")
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = ends - lengths
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(first + starts),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ],
                names=["doc_id", "start", "ids"],
            )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: its id, the tokens before it in the whole corpus, and its ids as little-endian uint32."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written file: the tokens of all files before it.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("first_token")).alias("first_token"), "doc_ids", "lengths", "words"
    )
    return placed.mapInArrow(_unpack, TOKENS_SCHEMA)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as packed token ids, each closed by id 0, and report where each lies and its checksum."""
    path = new_run_dir(spark, "token-blocks")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_blocks(documents, path, tokenizer_file("byte_bpe_50k.json"), end_token=0)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
