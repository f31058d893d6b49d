"""Runs of repeated words against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feelink.llm import periodic_runs
from feelink.llm.periodic_runs import repetition_report, text_runs, without_repetitions
from feelink.llm.recompression import Grammar


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs of four periods and six words or more, by start and then period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _kept(words: list, runs: list) -> list:
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return [word for at, word in enumerate(words) if at not in dropped]


def _texts(seed: int, count: int) -> list[list[bytes]]:
    rnd = random.Random(seed)
    texts = []
    for _ in range(count):
        alphabet = [b"%d" % one for one in range(rnd.choice((1, 2, 3, 30)))]
        words = rnd.choices(alphabet, k=rnd.randint(0, 70))
        if words and rnd.random() < 0.7:
            at, period = rnd.randrange(len(words)), rnd.randint(1, 12)
            words[at:at] = (words[at : at + period] * 9)[: rnd.randint(1, 9 * period)]
        texts.append(words)
    return texts


def test_grammar_compares_any_two_places():
    rnd = np.random.default_rng(5)
    for _ in range(60):
        words = np.resize(rnd.integers(0, rnd.integers(1, 4), rnd.integers(1, 30)), 40)
        one, other = np.nonzero(~np.eye(41, dtype=bool))
        grammar = Grammar(words)
        after, before = grammar.common_after(one, other), grammar.common_before(one, other)
        for a, b, ahead, behind in zip(one, other, after, before):
            differ = [at for at in range(40 - max(a, b)) if words[a + at] != words[b + at]]
            assert ahead == min(differ, default=40 - max(a, b))
            differ = [at for at in range(min(a, b)) if words[a - at - 1] != words[b - at - 1]]
            assert behind == min(differ, default=min(a, b))


@pytest.mark.parametrize("points", [1 << 21, 20])
def test_runs_equal_a_full_search(monkeypatch, points):
    monkeypatch.setattr(periodic_runs, "BATCH_POINTS", points)
    texts = _texts(1, 400)
    runs, counts, kept = text_runs(texts)
    expected = [_all_runs(words) for words in texts]
    assert counts == list(map(len, expected))
    assert [tuple(run) for run in runs.tolist()] == [run for own in expected for run in own]
    assert kept == [b" ".join(_kept(words, own)) for words, own in zip(texts, expected)]


def test_report_and_shortened_texts(spark):
    texts = {
        1: "go " * 6,
        2: "one two\tthree\n" * 5 + "end",
        3: "",
        4: None,
        5: "a b a b a b a",  # three and a half periods are too few
        6: "x y " * 7,  # only ASCII white space separates words
    }
    rows = [*texts.items(), (None, "a a a a a a b b b b b b b"), (1, texts[1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    report = repetition_report(documents)
    found = {row.doc_id: row for row in report.collect()}
    assert report.count() == len(rows) and len(found) == 7
    assert tuple(found[2])[1:6] == (1, 0, 15, 3, 5000)
    assert tuple(found[None])[1:6] == (2, 6, 7, 1, 7000)
    assert found[None].runs_sha256 == hashlib.sha256(b"0,6,1\n6,7,1\n").hexdigest()
    for doc_id in (3, 4, 5):
        assert tuple(found[doc_id])[1:6] == (0, None, None, None, None)
        assert found[doc_id].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[4].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    shorter = {row.doc_id: row.text for row in without_repetitions(documents).collect()}
    assert shorter == {1: "go", 2: "one two three end", 3: "", 4: None, 5: texts[5], 6: "x y", None: "a b"}
    assert repetition_report(documents.limit(0)).count() == 0
