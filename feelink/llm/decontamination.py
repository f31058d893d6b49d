"""Find benchmark items inside training documents, however long the documents are.

Items are partitioned by size, and each partition keeps a MinHash signature of its items: their shingles with the
smallest hashes.  An item of ``n`` shingles may miss at most a fifth of them, so a signature longer than that
must share a shingle with every document that contains the item; no document signature is needed, and none blurs a
short item in a long text.  Items found by signature are then compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Bytes of item text searched in one pass; larger benchmarks are searched block by block.
BLOCK_BYTES = 16 << 20

FOUND_TYPE = "array<struct<item_id: long, containment: double>>"


def shingles(text: str):
    """Five-word shingles of a text with A-Z lowered."""
    words = text.encode().lower().split()
    return zip(*(words[at:] for at in range(SHINGLE_WORDS)))


class ItemIndex:
    """Benchmark items by the shingles of their signatures."""

    def __init__(self, items: list[tuple[int | None, str]], min_containment: float):
        self.min_containment = min_containment
        self.items: list[tuple[int | None, frozenset]] = []
        partitions = defaultdict(list)
        for item_id, text in dict.fromkeys(items):
            if words := frozenset(shingles(text)):
                partitions[len(words).bit_length()].append(len(self.items))
                self.items.append((item_id, words))
        self.signed = defaultdict(list)
        for members in partitions.values():
            largest = max(len(self.items[number][1]) for number in members)
            # One more than the shingles that the largest item of the partition may miss.
            length = largest - math.ceil(min_containment * largest - 1e-9) + 1
            for number in members:
                hashed = sorted(self.items[number][1], key=lambda one: xxhash.xxh64_intdigest(b" ".join(one)))
                for one in hashed[:length]:
                    self.signed[one].append(number)
        self.keys = frozenset(self.signed)

    def search(self, text: str) -> list[tuple[int | None, float]]:
        """Items contained in a text, with the share of their shingles that it holds."""
        if not (hits := self.keys.intersection(shingles(text))):
            return []
        present, found = set(shingles(text)), []
        for number in sorted({number for hit in hits for number in self.signed[hit]}):
            item_id, words = self.items[number]
            containment = len(words & present) / len(words)
            if containment >= self.min_containment:
                found.append((item_id, containment))
        return found


@lru_cache(maxsize=1)
def _index(items: Broadcast, min_containment: float) -> ItemIndex:
    return ItemIndex(items.value, min_containment)


def items_found(text: Column, items: Broadcast, min_containment: float = MIN_CONTAINMENT) -> Column:
    """Array column of the items that a text contains."""

    @F.arrow_udf(FOUND_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        index = _index(items, min_containment)
        found = [
            [{"item_id": item_id, "containment": share} for item_id, share in index.search(text or "")]
            for text in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return find(text)


def item_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text"):
    """Broadcast the items in blocks of bounded size, one after the other."""
    spark = items.sparkSession
    texts = items.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Equal rows would all fall into one block; stored, so that repeats are removed once and not for every block.
    texts = materialize(texts.distinct())
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        chosen = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast([tuple(row) for row in chosen.collect()])


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id``, ``item_id``, ``containment``.

    A document contains an item if it holds at least ``min_containment`` of the item's distinct five-word shingles.
    Items of fewer than five words are too short to tell and are never found.  Repeated document rows give repeated
    result rows; repeated item rows count once.
    """
    found = None
    for block in item_blocks(items):
        matches = items_found(F.col(text_col), block, min_containment)
        part = documents.select(F.col(id_col).alias("doc_id"), F.explode(matches).alias("found"))
        found = part if found is None else found.unionByName(part)
    return found.select("doc_id", "found.*")


def without_items(
    documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT, text_col: str = "text"
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for number, block in enumerate(item_blocks(items)):
        if number:
            documents = materialize(documents)  # so that no task holds more than one block of items
        documents = documents.where(F.size(items_found(F.col(text_col), block, min_containment)) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contained_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
