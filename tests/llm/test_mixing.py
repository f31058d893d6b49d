"""Source targets against step-by-step sharing, and the words that a mix takes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from feelink.llm.mixing import cycled_weights, mixed_documents, mixed_sources, share_out, with_repeats


def _shared(sizes: dict, weights: dict, total: float, most: float = 2) -> dict:
    targets, open_ = {}, set(sizes)
    while open_:
        rest = total - sum(targets.values())
        parts = {one: rest * weights[one] / sum(weights[other] for other in open_) for one in open_}
        above = {one for one in open_ if parts[one] > most * sizes[one]}
        targets |= {one: most * sizes[one] for one in above} if above else parts
        open_ = open_ - above if above else set()
    return targets


def test_targets_equal_step_by_step_sharing(spark):
    rnd = random.Random(4)
    for _ in range(4):
        names = [f"s{at}" for at in range(9)]
        sizes = {name: int(rnd.paretovariate(0.6)) for name in names} | {"s0": 0}
        weights = {name: rnd.choice((1, 2, 3)) for name in names}
        sources = spark.createDataFrame([(n, sizes[n], weights[n]) for n in names], "source string, source_size long, weight int")
        total = 1.5 * sum(sizes.values())
        found = {row.source: row.target for row in share_out(sources, total).collect()}
        assert found == pytest.approx(_shared(sizes, weights, total))
        # More than all sources can give.
        assert {row.source: row.target for row in share_out(sources, 3 * total).collect()} == {n: 2 * sizes[n] for n in names}


def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    rnd = random.Random(9)
    rows = [
        (at, " \n".join(["word"] * rnd.randint(0, 40)), rnd.choice(("a", "a", "a", "a", "b", "é", "", None)), "own")
        for at in range(1500)
    ]
    rows += [(None, None, "a", None), (5000, "  \t", "only", None), (5000, "  \t", "only", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    weights = cycled_weights(documents)
    assert {row.source: row.weight for row in weights.collect()} == {"": 3, "a": 1, "b": 2, "only": 3, "é": 1, None: 2}
    found = with_repeats(documents, weights)
    assert found.columns == ["doc_id", "text", "source", "size", "source_size", "target", "repeats"]
    taken, targets, sizes = Counter(), {}, defaultdict(int)
    for row in found.collect():
        assert row["size"] == len((row.text or "").encode().split()) and 0 <= row.repeats <= 2
        taken[row.source] += row["size"] * row.repeats
        targets[row.source] = row.target
        sizes[row.source] += row["size"]
    assert found.count() == len(rows)
    assert targets == pytest.approx(_shared(sizes, {row.source: row.weight for row in weights.collect()}, 1.5 * sum(sizes.values())))
    assert all(abs(taken[source] - target) <= 20 for source, target in targets.items())
    mix = mixed_documents(documents.repartition(7), weights)
    assert mix.columns == documents.columns
    again = Counter(row.doc_id for row in mix.collect())
    assert again == Counter({row.doc_id: row.repeats for row in found.where("doc_id < 5000 AND repeats > 0").collect()}) + Counter(
        {row.doc_id: 2 * row.repeats for row in found.where("doc_id = 5000").limit(1).collect()}
    ) + Counter({None: found.where("doc_id IS NULL").first().repeats})
    other = with_repeats(documents, weights, seed=18)
    assert other.where("repeats > 0").exceptAll(found.where("repeats > 0")).count() > 0


def test_mix_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert mixed_sources(spark, str(tmp_path)).count() == 0
