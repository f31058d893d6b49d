"""Quality rules whose cutoffs follow each language and source.

Counts per document feed mergeable quantile sketches (KLL) per language and source.  A document is rejected if a measure
lies far outside the middle half of its own group, so clean but unusual sources keep their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SPACE_SIGNS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# How many widths of the middle half a measure may lie outside it.
FENCE_WIDTHS = 6.0
# A group of fewer documents takes the cutoffs of its language, and a small language those of the whole corpus.
MIN_GROUP = 100
# Measures with the least width assumed for the middle half, and whether low values are suspect too.
MEASURES = {
    "word_length": (0.25, True),
    "symbol_share": (0.02, False),
    "dup_line_share": (0.06, False),
    "repeat_share": (0.06, False),
}


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def of(words: Column) -> Column:
        last = F.size(words) - 3
        windows = F.transform(
            F.sequence(F.lit(0), last),
            lambda at: F.struct(
                F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("window"), at.alias("at")
            ),
        )

        def repeated(ordered: Column) -> Column:
            same = F.filter(
                ordered,
                lambda one, at: (F.get(ordered, at - 1)["window"] == one["window"]).eqNullSafe(True)
                | (F.get(ordered, at + 1)["window"] == one["window"]).eqNullSafe(True),
            )
            return F.aggregate(
                F.sort_array(F.transform(same, lambda one: one["at"])),
                F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                lambda state, at: F.struct(
                    at.alias("last"), (state["n"] + F.least(F.lit(3), at - state["last"])).alias("n")
                ),
                lambda state: state["n"],
            )

        counted = F.get(F.transform(F.array(F.sort_array(windows)), repeated), F.lit(0))
        return F.when(last >= 1, counted).otherwise(0)

    return F.get(F.transform(F.array(words), of), F.lit(0))


def text_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use.  A null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_SIGNS, "") != "")
    words = _words(text)
    return documents.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.translate(text, SPACE_SIGNS, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": _repeated_words(words).cast("long"),
        }
    )


def _with_shares(measured: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return measured.withColumns(
        {
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )


def group_fences(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure for every language and source.

    Sketches of sources merge into those of their language, and these into one of the corpus.
    """
    sources = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    sources = materialize(sources)
    languages = sources.groupBy("lang").agg(*merged).alias("language")
    corpus = sources.agg(*merged).alias("corpus")  # one row
    joined = (
        sources.alias("own")
        .join(languages, F.col("own.lang").eqNullSafe(F.col("language.lang")))
        .join(F.broadcast(corpus))
    )

    def fences(name: str) -> list[Column]:
        least, both_sides = MEASURES[name]
        sketch = (
            F.when(F.col("own.n") >= MIN_GROUP, F.col(f"own.{name}"))
            .when(F.col("language.n") >= MIN_GROUP, F.col(f"language.{name}"))
            .otherwise(F.col(f"corpus.{name}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        reach = FENCE_WIDTHS * F.greatest(high - low, F.lit(least))
        lowest = low - reach if both_sides else F.lit(float("-inf"))
        return [lowest.alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]

    return joined.select("own.lang", "own.source", *(fence for name in MEASURES for fence in fences(name)))


def quality_verdicts(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Counts, the fixed base rule and the adaptive verdict of every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half their words in repeated windows; ``kept``
    is true for the others whose measures lie within the fences of their language and source.  Documents without a
    language or source form groups of their own.
    """
    slim = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        F.col(text_col).alias("text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = materialize(_with_shares(text_measures(slim).drop("text")).withColumn("base_failed", failed))
    # Cutoffs come from documents that pass the base rule; a group without any has no cutoff to miss.
    fences = group_fences(measured.where("not base_failed")).alias("fence")
    within = F.lit(True)
    for name in MEASURES:
        within &= F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    same_group = F.col("own.lang").eqNullSafe(F.col("fence.lang")) & F.col("own.source").eqNullSafe(F.col("fence.source"))
    return (
        measured.alias("own")
        .join(fences, same_group, "left")
        .select("own.*", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
