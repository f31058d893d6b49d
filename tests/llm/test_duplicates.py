"""Near duplicates, repeated passages and benchmark items against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feelink.llm.components import smallest_in_component
from feelink.llm.decontamination import contained_items, item_blocks, shingles, without_items
from feelink.llm.line_dedup import line_chunks, without_repeated_passages
from feelink.llm.simhash import (
    fingerprint,
    fingerprinted_groups,
    near_duplicate_groups,
    one_of_each_group,
    text_fingerprint,
    vantage_shards,
)
from feelink.llm.vantage import chained_groups


def _chained(points: np.ndarray, radius: int) -> dict[int, int]:
    """Smallest position of each point's group, by comparing all pairs."""
    root = list(range(len(points)))

    def find(at: int) -> int:
        while root[at] != at:
            at = root[at]
        return at

    for at in range(len(points)):
        for other in np.flatnonzero(np.bitwise_count(points[at] ^ points[at + 1 :]) <= radius) + at + 1:
            low, high = sorted((find(at), find(int(other))))
            root[high] = low
    return {at: find(at) for at in range(len(points))}


def _points(count: int, seed: int) -> np.ndarray:
    """Random fingerprints, many of them a few bits from another."""
    rnd = np.random.default_rng(seed)
    points = list(rnd.integers(0, 2**64 - 1, count, dtype=np.uint64))
    for _ in range(count):
        one = points[rnd.integers(0, len(points) // 4 + 1)]
        for bit in rnd.integers(0, 64, rnd.integers(1, 7)):
            one ^= np.uint64(1) << np.uint64(bit)
        points.append(one)
    return np.unique(np.array(points, dtype=np.uint64))


def test_vantage_trees_find_all_groups():
    for count in (1, 40, 1500):
        points = _points(count, count)
        expected = _chained(points, 4)
        found = {at: at for at in expected}
        for group in chained_groups(points, 4):
            found |= dict.fromkeys(group.tolist(), int(group.min()))
        assert found == expected


def test_fingerprint_groups_in_split_shards(spark, monkeypatch):
    monkeypatch.setattr("feelink.llm.simhash.LEAST_BLOCK", 50)
    monkeypatch.setattr("feelink.llm.simhash.SHARD_POINTS", 100)
    points = _points(600, 3).view(np.int64).tolist()
    documents = spark.createDataFrame([(at, one) for at, one in enumerate(points)], "doc_id long, fingerprint long")
    groups = near_duplicate_groups(documents)
    found = {row.fingerprint: row.component_id for row in groups.collect()}
    expected = _chained(np.array(points, dtype=np.int64).view(np.uint64), 4)
    assert found == {points[at]: low for at, low in expected.items()}


def _together(points: np.ndarray, places: tuple, left: int, right: int) -> bool:
    """Whether two points share a shard in which one of them is at home."""
    at, shard, home = places
    left_in, right_in = (dict(zip(shard[at == one].tolist(), home[at == one].tolist())) for one in (left, right))
    return any(left_in[one] or right_in[one] for one in left_in.keys() & right_in.keys())


def test_vantage_shards_prune_a_table_without_losing_neighbours(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    distinct = documents.select(fingerprint(F.col("text")).alias("fingerprint")).distinct()
    points = np.array([row.fingerprint for row in distinct.collect()], dtype=np.int64).view(np.uint64)
    distinct = spark.createDataFrame([(one,) for one in points.view(np.int64).tolist()], "fingerprint long")
    places = at, shard, home = vantage_shards(distinct, max_bits=4, shard_points=100).places(points)
    assert (np.bincount(at[home], minlength=len(points)) == 3).all()  # one home in each of three trees
    near = [
        (left, left + 1 + int(right))
        for left in range(len(points))
        for right in np.flatnonzero(np.bitwise_count(points[left] ^ points[left + 1 :]) <= 4)
    ]
    assert near and all(_together(points, places, *pair) for pair in near)
    # Without borders that overlap, some neighbours would never meet; without splits, all pairs would be compared.
    _, place, sizes = np.unique(shard, return_inverse=True, return_counts=True)
    assert len(sizes) > 100
    assert (np.bincount(place, home) * sizes).sum() < 0.7 * len(points) ** 2 / 2


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = smallest_in_component(edges).collect()
    assert {row.node: row.root for row in roots} == dict.fromkeys(range(1, 201), 0)


def test_document_groups_with_odd_rows(spark, odd_dir):
    found = fingerprinted_groups(spark, odd_dir).toPandas()
    assert len(found) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    prints, place = np.unique(np.array([int(one, 16) for one in found.fingerprint], dtype=np.uint64), return_inverse=True)
    expected = found.doc_id.groupby([_chained(prints, 4)[at] for at in place]).transform("min")
    assert (expected.fillna(-1) == found.component_id.fillna(-1)).all()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{number}" for number in range(80))
    rows = [(3, text), (1, text), (1, text), (2, "other words here"), (None, "nobody's own text"), (None, "nobody's own text")]
    rows += [(7, ""), (8, None), (9, " \n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("clashing name"))
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == [
        (0, "nobody's own text"), (1, text), (2, "other words here"), (7, "")
    ]
    assert one_of_each_group(documents.limit(0)).count() == 0
    assert text_fingerprint(" \t\n") == 0


def test_chunks_join_to_the_text(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    cut = documents.select(F.coalesce("text", F.lit("")).alias("text"), line_chunks(F.col("text")).alias("chunks"))
    assert cut.where(F.array_join("chunks", "\n") != F.col("text")).count() == 0


def test_passages_go_from_all_but_the_first_document(spark):
    passage = "A long passage that several pages carry. " * 8
    own = [f"Line {number} of its own." for number in range(6)]
    rows = [
        (2, "\n".join([own[0], passage, own[1]])),
        (1, "\n".join([passage, own[2]])),
        (4, "\n".join([own[3], passage, passage])),
        (5, own[4]),
        (6, own[4]),
        (7, None),
        (None, passage),
        (8, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("clashing name"))
    found = {row.doc_id: row for row in without_repeated_passages(documents).collect()}
    assert found[1].text == rows[1][1] and found[1].removed_chunks == 0
    assert found[2].text == "\n".join(own[:2]) and found[4].text == own[3] and found[4].removed_chunks == 2
    assert found[5].text == found[6].text == own[4]  # one short line alone is no passage
    assert found[7].text is None and found[8].text == "" and found[None].text == ""
    assert without_repeated_passages(documents.limit(0)).count() == 0


def test_passages_of_short_lines_go_whole_whatever_stands_around_them(spark):
    # Invented lines: passages of 1 to 25 lines and just over 50 words, each in three documents between lines of their own.
    passages = []
    for size in range(2, 26):
        words = [f"p{size}w{at}" for at in range(51)]
        cuts = [51 * at // size for at in range(size + 1)]
        passages.append([" ".join(words[start:end]) for start, end in zip(cuts, cuts[1:])])
    passages += [[" ".join(["word"] * 40 + [f"u{at}"]) for at in range(2)], ["x", " ".join(f"long{at}" for at in range(49)), "y"]]
    passages.append([" ".join("ab"[at % 2] for at in range(51))])  # 51 words in 101 characters
    rows, own = [], {}
    for number, passage in enumerate(passages):
        for copy in range(3):
            doc_id = 100 * copy + number
            own[doc_id] = [f"Document {doc_id} begins.", f"Document {doc_id} ends."]
            gap = "\n\n" if copy == 2 else "\n"
            rows.append((doc_id, "\n".join([own[doc_id][0], gap.join(passage), own[doc_id][1]])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in without_repeated_passages(documents).collect()}
    for doc_id, text in rows:
        first = doc_id < 100
        assert found[doc_id].text == (text if first else "\n".join(own[doc_id]))
        assert found[doc_id].removed_chunks == (0 if first else len(passages[doc_id % 100]))


def test_passages_shared_by_rows_without_an_id_or_with_the_same_one(spark):
    passage = "Both of these lines " * 10 + "\n" + "stand in every row. " * 10
    for doc_id in (None, 5):
        rows = [(doc_id, f"{passage}\nRow {number} adds this.") for number in range(6)]
        found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(row.removed_chunks for row in found) == [0, 2, 2, 2, 2, 2]
        assert sorted(row.text.split("\n")[-1] for row in found) == [f"Row {number} adds this." for number in range(6)]


def test_short_repeats_and_ordinary_lines_stay(spark):
    # Made-up code, dialogue and lists.
    texts = {
        1: "int add(int a, int b) {\n  if (a) {\n    return a + b;\n  }\n}",
        2: "int sub(int a, int b) {\n  if (b) {\n    return a - b;\n  }\n}",
        3: "- Are you there?\n- Yes.\n- No.\n- Yes.\n- No.",
        4: "- Is it late?\n- Yes.\n- No.\n- Yes.\n- No.",
        5: "b\nb\nb",
        6: " ".join(["forty"] * 40) + "\nends here",
        7: " ".join(["forty"] * 40) + "\nends there",
    }
    # Passages that stand next to such lines go without them.
    passage = "\n".join(f"This is line {at} of a passage that two files share." for at in range(8))
    texts |= {8: f"x = 1\n}}\n{passage}\n}}\ny = 1", 9: f"x = 2\n}}\n{passage}\n]\ny = 2"}
    found = {row.doc_id: row.text for row in without_repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert found == texts | {9: "x = 2\n]\ny = 2"}


def test_copies_within_a_text_leave_the_first_one(spark):
    line = " ".join(f"word{at}" for at in range(30))
    rows = [(1, "\n".join([line] * 5)), (2, f"{line}\nbetween\n{line}"), (3, "漢字" * 300), (4, "漢字" * 300)]
    found = {row.doc_id: row for row in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == line and found[3].text == rows[2][1] and found[4].text == ""
    assert found[2].text == rows[1][1]  # a single line of 30 words is no passage


def test_contained_items_equal_brute_force(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    known = {(row.item_id, frozenset(shingles(row.text or ""))) for row in items.collect()}
    expected, clean = [], 0
    for row in documents.collect():
        present = set(shingles(row.text or ""))
        held = [(row.doc_id, item) for item, words in known if words and len(words & present) >= 0.8 * len(words)]
        expected += held
        clean += not held
    found = [(row.doc_id, row.item_id) for row in contained_items(documents, items).collect()]
    assert found and sorted(found, key=str) == sorted(expected, key=str)
    assert without_items(documents, items).count() == clean


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("feelink.llm.decontamination.BLOCK_BYTES", 40)
    texts = [f"item {n} asks how many of these {n} words remain in the text" for n in range(9)]
    items = spark.createDataFrame([*enumerate(texts), (None, None), (99, "too short")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "x " * 5000 + texts[4] + " y" * 5000), (2, "too short"), (3, None)], "doc_id long, text string")
    assert [(row.doc_id, row.item_id) for row in contained_items(documents, items).collect()] == [(1, 4)]
    assert sorted(row.doc_id for row in without_items(documents, items).collect()) == [2, 3]
    assert without_items(documents, items.limit(0)).count() == 3


def test_repeated_items_are_sent_once(spark):
    item = (3, "one item that fills every row of the table")
    items = spark.createDataFrame([item] * 500, "item_id long, text string")
    assert [block.value for block in item_blocks(items)] == [[item]]
