"""Token counts, packed ids and trie encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feelink.llm import simple8b
from feelink.llm.chunks import tokenizer_file
from feelink.llm.token_blocks import packed_token_ids, read_token_blocks, write_token_blocks
from feelink.llm.token_counts import MergeCounter, token_count
from feelink.llm.trie_encoding import TrieEncoder, decode_ids, encode_text, encoding_report

BYTE_LEVEL, WORD_ENDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")

# Odd texts made up for the test: white space of every kind, special strings, marks, long runs.
ODD = [
    "", " ", "  a", "a  ", "a  b \n c\n\n d", "x<|endoftext|> y <|startoftext|>", "Don't WE'LL 's", "漢字 🎉 é́ x\x1c y\x85 z",
    "a" * 3000, "0" * 300 + " .. ... --", "\n\n a", "ΑΣ ﬁ İ ǅ ẞ", "a <|endoftext|>\n b", "a \tb",
]


def _texts() -> list[str]:
    rnd = random.Random(7)
    mixed = ["".join(rnd.choice(" a\nbé'st1.　\x1f<|endoftext|>́À!") for _ in range(30)) for _ in range(400)]
    words = ["".join(rnd.choice("inthaeror") for _ in range(rnd.randint(1, 30))) for _ in range(400)]
    return ODD + mixed + words


def test_counts_equal_the_library():
    library, counter = Tokenizer.from_file(BYTE_LEVEL), MergeCounter(BYTE_LEVEL)
    for text in _texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_trie_encoding_and_decoding_equal_the_library():
    library, encoder = Tokenizer.from_file(WORD_ENDS), TrieEncoder(WORD_ENDS)
    encoder.learn(_texts())
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids, text
        assert encoder.decode(np.array(ids, dtype=np.int64)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("top", [2, 30, 50257, 2**32, 2**60, 2**64 - 1])
def test_simple8b_round_trip(top):
    rnd = np.random.default_rng(top % 1000)
    for count in (0, 1, 59, 60, 61, 1000):
        values = rnd.integers(0, top, count, dtype=np.uint64)
        values[count // 2 : count // 2 + 70] = 0
        assert (simple8b.decode(simple8b.encode(values), count) == values).all()


def test_simple8b_escapes_look_like_headers():
    values = np.array([1, 2**61, 2**64 - 1, (15 << 60) | 2, 3, 2**63, 5], dtype=np.uint64)
    assert (simple8b.decode(simple8b.encode(values), len(values)) == values).all()


def test_stored_ids_lie_in_document_order(spark, tmp_path):
    rows = [(5, "five"), (None, "no id"), (2, None), (2, "two again"), (9, ""), (7, " spaces  and\n lines ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clashing name"))
    write_token_blocks(documents, str(tmp_path / "blocks"), BYTE_LEVEL, end_token=0)
    found = read_token_blocks(spark, str(tmp_path / "blocks")).orderBy("start").collect()
    library, start = Tokenizer.from_file(BYTE_LEVEL), 0
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, start, ids.tobytes())
        start += len(ids)


def test_packed_documents_report_checksums(spark, odd_dir):
    library = Tokenizer.from_file(BYTE_LEVEL)
    texts = [row.text or "" for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    encoded = [np.array([*one.ids, 0], dtype="<u4") for one in library.encode_batch(texts, add_special_tokens=False)]
    found = packed_token_ids(spark, odd_dir).collect()
    assert sorted(row.ids_crc32 for row in found) == sorted(zlib.crc32(ids.tobytes()) for ids in encoded)
    assert sum(row.n_tokens for row in found) == sum(map(len, encoded))


def test_columns_take_nulls_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    counted = documents.select(token_count(F.col("text"), BYTE_LEVEL).alias("n"), encode_text(F.col("text"), WORD_ENDS).alias("ids"))
    assert [(row.n, row.ids) for row in counted.collect()] == [(0, [])] * 3
    assert documents.select(decode_ids(F.array().cast("array<int>"), WORD_ENDS).alias("t")).first().t == ""
    assert encoding_report(documents.limit(0), WORD_ENDS).count() == 0
    assert encoding_report(documents, WORD_ENDS).select("n_tokens").distinct().collect()[0][0] == 0
