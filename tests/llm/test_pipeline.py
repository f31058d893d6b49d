"""The pipeline on a few documents of each kind, made up for the test, with odd values and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["rivals", "root", "id", "fingerprint", "removed_chunks", "chunk", "hash", "item_id", "found", "toxic", "order"]


def _prose(seed: int, words: int = 120) -> str:
    """Invented words, so that no two texts are alike."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abdeiklmnorstu", k=rnd.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage, item = _prose(100, 60), _prose(101, 30)
    texts = {
        1: _prose(1),
        2: _prose(1),  # a copy
        3: "You are a stupid idiot, you moron! " * 20,
        4: f"{_prose(4)}\n{passage}\n{_prose(5)}",
        5: f"{_prose(6)}\n{passage}\n{_prose(7)}",
        6: f"{_prose(8)} {item} {_prose(9)}",
        7: None,
        8: _prose(10, 60_000),
    }
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()] + [(None, _prose(11), None, None, None)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents = documents.withColumns({name: F.lit(f"own {name}") for name in NAMES})
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 0, None), (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, item), (2, None), (None, "short")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder, documents, texts, passage


def test_stages_remove_what_they_should_and_keep_the_rest(spark, corpus):
    folder, docs, texts, passage = corpus
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns[5:] == NAMES
        assert docs.where(" OR ".join(f"{column} <> 'own {column}'" for column in NAMES)).count() == 0
        kept[name] = {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
    assert set(texts) - set(kept["toxicity"]) == {3}
    assert passage in kept["line dedup"][4] and passage not in kept["line dedup"][5]
    assert set(kept["near duplicates"]) == {1, 4, 5, 6, 7, 8, None}
    assert set(kept["decontamination"]) == {1, 4, 5, 7, 8, None}
    assert kept["decontamination"][8] == texts[8]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id: row.n_tokens > 0 for row in encoded.collect()} == {
        doc_id: bool(text) for doc_id, text in kept["decontamination"].items()
    }


def test_empty_tables_give_an_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
