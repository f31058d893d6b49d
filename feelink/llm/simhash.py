"""Near-duplicate documents by SimHash fingerprints, searched exactly through vantage-point trees.

The upper levels of the trees cut the distinct fingerprints into shards by their distance to vantage points.  A fingerprint
near a border is also compared in the shards across it, so that every pair within the distance meets in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.llm.components import smallest_in_component
from feelink.llm.vantage import VantageShards, shard_groups
from feelink.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints at home in a shard, on average, and the most levels of splits.
SHARD_POINTS = 256
MOST_LEVELS = 21
# Fingerprints that vantage points and median distances are taken from; any choice gives the same groups.
SAMPLED_POINTS = 1024
# A shard is cut into blocks so that none holds more than this share of all fingerprints, or this many in small tables.
BLOCK_SHARE = 512
LEAST_BLOCK = 8192


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero for a text without words."""
    words = text.encode().lower().split()  # on bytes, both treat ASCII letters and white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[at:] for at in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash column of a text column; a null text has the fingerprint of an empty one."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text or "", shingle_words) for text in texts.to_pylist()], pa.int64())

    return simhash(text)


def _place(shards: VantageShards):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            at, shard, home = shards.places(points.view(np.uint64))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (shard, points[at], home))), names=["shard", "fingerprint", "home"])

    return place


def _link_cells(max_bits: int):
    def edges(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points, home = map(np.concatenate, zip(*parts))
        for group in shard_groups(points.view(np.uint64), home, max_bits):
            members = points[group]
            yield members[1:], np.full(len(members) - 1, members[0])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts = None, []
        for batch in batches:
            *keys, points, home = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cells = np.stack(keys, axis=1)
            cuts = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1).tolist(), len(points)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if (this := tuple(cells[start])) != cell:
                    if parts:
                        found += edges(parts)
                    cell, parts = this, []
                parts.append((points[start:end], home[start:end]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])
        if parts and (found := list(edges(parts))):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

    return link


def vantage_shards(distinct: DataFrame, max_bits: int, shard_points: int) -> VantageShards:
    """Vantage points for the fingerprints of a table, with as many levels as its size needs."""
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(1, distinct.count()) / shard_points))))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLED_POINTS).collect()
    return VantageShards(np.array([row.fingerprint for row in sample], dtype=np.int64).view(np.uint64), max_bits, levels)


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_bits`` bits, enough to connect all such pairs.

    ``distinct`` has one long column ``fingerprint`` without repeats.  A shard with many fingerprints is cut into
    blocks, and every pair of its blocks is searched in a cell of its own, so no task receives a whole hot shard.
    """
    shards = vantage_shards(distinct, max_bits, SHARD_POINTS)
    placed = distinct.mapInArrow(_place(shards), "shard long, fingerprint long, home boolean")
    block = max(LEAST_BLOCK, distinct.count() // BLOCK_SHARE)
    # Few shards are that large: a fingerprint lies in at most 22 shards of each tree.
    blocks = placed.groupBy("shard").count().where(F.col("count") > block)
    blocks = blocks.select("shard", F.ceil(F.col("count") / block).alias("blocks"))
    cells = (
        placed.join(F.broadcast(blocks), "shard", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "home")
    )
    keys = ["shard", "low", "high"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_link_cells(max_bits), "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id", fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """The group of every distinct fingerprint: ``fingerprint``, ``root`` (a fingerprint naming the group), ``component_id``.

    A group holds all documents connected by steps of at most ``max_bits`` differing bits, and ``component_id`` is its
    smallest document id, null if no document of it has one.
    """
    distinct = materialize(
        documents.groupBy(F.col(fingerprint_col).alias("fingerprint")).agg(F.min(id_col).cast("long").alias("first_id"))
    )
    roots = smallest_in_component(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(groups, "root").select("fingerprint", "root", "component_id")


def fingerprinted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    marked = materialize(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    groups = near_duplicate_groups(marked).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Of rows that repeat an id within a group one stays, and of a group without ids one row stays.
    """
    mark, root, rivals = "__simhash", "__simhash_root", "__simhash_rivals"
    marked = materialize(documents.withColumn(mark, fingerprint(F.col(text_col), shingle_words)))
    groups = near_duplicate_groups(marked, max_bits, id_col, mark)
    slim = marked.select(F.col(id_col).alias("id"), F.col(mark).alias("fingerprint"))
    first = slim.join(groups, "fingerprint").where(F.col("id").eqNullSafe(F.col("component_id")))
    # Rows that may stay, with the number of rows competing for the one place of their group.
    competing = first.groupBy("root").agg(F.count("*").alias("rivals"))
    kept = materialize(first.distinct().join(competing, "root").select("id", "fingerprint", "root", "rivals"))
    chosen = marked.join(
        kept, marked[id_col].eqNullSafe(kept.id) & (marked[mark] == kept.fingerprint)
    ).select(*(marked[name] for name in documents.columns), kept.root.alias(root), kept.rivals.alias(rivals))
    alone = chosen.where(F.col(rivals) == 1).select(*documents.columns)
    return alone.unionByName(chosen.where(F.col(rivals) > 1).dropDuplicates([root]).select(*documents.columns))
