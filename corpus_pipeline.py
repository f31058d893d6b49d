"""A training corpus from raw documents, in stages that are each stored before the next one reads them.

Every stage takes the session, the documents that the stage before it kept, and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.llm.chunks import tokenizer_file
from feelink.llm.decontamination import without_items
from feelink.llm.line_dedup import without_repeated_passages
from feelink.llm.simhash import one_of_each_group
from feelink.llm.toxicity import grammar_from_labels, toxicity
from feelink.llm.trie_encoding import encoding_report
from feelink.session import materialize

TOXIC_SCORE = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    grammar = grammar_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), grammar) < TOXIC_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those of which nothing is left are copies and go."""
    removed = "__removed_chunks"
    cleaned = without_repeated_passages(docs, removed_col=removed)
    emptied = (F.col(removed) > 0) & (F.trim(F.translate("text", "\t\n\x0b\f\r", "")) == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with near-equal fingerprints."""
    return one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return encoding_report(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
