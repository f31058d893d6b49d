"""How much the sources of each language differ in their words.

Every source of a language gives each common term a share of its words.  Two sources are compared by a chi-square-like
distance of these shares, summed over all terms.  A share depends on nothing but the term's count in the source, so terms
are kept as bitmaps per source and count: the overlap of two bitmaps tells how many terms have this pair of counts, and the
distance is worked out once for each pair of counts instead of once for each term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelink.session import materialize

# A term belongs to the common terms of a language if this many of its documents hold it.
MIN_DOCUMENTS = 10
# Terms listed per source as typical of it.
TOP_TERMS = 10
# Shares are whole numbers of this unit's parts, so that all sums are exact.
SHARE_UNIT = 1_000_000_000
# Terms of one count that are numbered together, so that no task numbers all rare terms of a language.
NUMBERED_TOGETHER = 1 << 16
# Terms a task counts before it hands them on; it bounds memory, not results.
HELD_TERMS = 500_000

COUNTS_SCHEMA = "lang string, source string, term binary, n long, documents long"

# Letters and signs outside ASCII belong to terms, with A-Z lowered; all other bytes separate them.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, per language and source."""
    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        types = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "documents": pa.int64()}
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types.values())), names=list(types))

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(_TERM_BYTES).split()
            known = len(counts[lang, source])
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
            held += len(counts[lang, source]) - known
            if held > HELD_TERMS:
                yield counted()
                counts.clear(), documents.clear()
                held = 0
    yield counted()


def term_counts(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Per language, source and term: occurrences ``n`` and number of ``documents`` with the term.

    Each task adds up its own texts before anything is shuffled.  Null texts, languages and sources count as empty.
    """
    text, lang, source = (F.coalesce(F.col(name), F.lit("")) for name in (text_col, lang_col, source_col))
    slim = documents.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    parts = slim.mapInArrow(_count_terms, COUNTS_SCHEMA).withColumn("term", F.col("term").cast("string"))
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units of ``SHARE_UNIT``, from its count, that of all terms, and the number of terms."""
    wide = (count + 2).cast("decimal(38,0)") * SHARE_UNIT
    return 1 + F.call_function("div", wide, (total + 2 * terms).cast("decimal(38,0)"))


def _distance(p: str, q: str) -> str:
    """SQL text for the distance of two shares."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _bitmaps(shares: DataFrame) -> DataFrame:
    """Bitmaps of 64 terms, one for each source and count that occurs among them: ``lang, word, source, n, p, zero, bits``.

    Terms with the same count in their language share bitmaps, because their counts in the sources are alike too.
    """
    terms = shares.select("lang", "lang_n", "term").distinct()
    sizes = terms.groupBy("lang", "lang_n").agg(F.expr(f"1 + count(*) div {NUMBERED_TOGETHER}").alias("parts"))
    split = terms.join(sizes, ["lang", "lang_n"]).withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts")))
    number = F.row_number().over(Window.partitionBy("lang", "lang_n", "part").orderBy("term")) - 1
    placed = split.withColumn("number", number).select(
        "lang", "term", F.expr("struct(lang_n, part, number div 64) AS word"), F.expr("shiftleft(1L, number % 64) AS bit")
    )
    levels = shares.join(placed, ["lang", "term"]).groupBy("lang", "word", "source", "n", "p", "zero")
    return levels.agg(F.bit_or("bit").alias("bits"))


def _pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Distance of every two sources of a language, once per pair: ``lang, low, high, value``.

    At first each term counts as if only one of the two sources had it, or none.  The terms that both have, found by
    overlapping bitmaps, then correct the sum.
    """
    amount = "sum({}) AS value"
    one, other = sources.alias("one"), sources.alias("other")
    pairs = one.join(other, F.expr("one.lang = other.lang AND one.source < other.source"))
    absent = pairs.selectExpr(
        "one.lang",
        "one.source AS low",
        "other.source AS high",
        f"(one.terms - one.present - other.present) * {_distance('one.zero', 'other.zero')} AS value",
    )
    levels = shares.groupBy("lang", "source", "n", "p").agg(F.count("*").alias("terms"))
    alone = levels.alias("one").join(other, F.expr("one.lang = other.lang AND one.source <> other.source"))
    alone = alone.groupBy(
        "one.lang", F.least("one.source", "other.source").alias("low"), F.greatest("one.source", "other.source").alias("high")
    ).agg(F.expr(amount.format(f"one.terms * {_distance('one.p', 'other.zero')}")))
    bitmaps = materialize(_bitmaps(shares))
    met = bitmaps.alias("one").join(
        bitmaps.alias("other"), F.expr("one.lang = other.lang AND one.word = other.word AND one.source < other.source")
    )
    correction = (
        f"{_distance('one.p', 'other.p')} - {_distance('one.p', 'other.zero')}"
        f" - {_distance('one.zero', 'other.p')} + {_distance('one.zero', 'other.zero')}"
    )
    shared = met.groupBy("one.lang", F.col("one.source").alias("low"), F.col("other.source").alias("high")).agg(
        F.expr(amount.format(f"bit_count(one.bits & other.bits) * ({correction})"))
    )
    return absent.unionByName(alone).unionByName(shared).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Distances between the sources of each language, and the terms most typical of each source.

    Rows of part ``pair`` give for a source every other source of its language (``item``) with their distance
    (``value``); rows of part ``term`` give the ``top_terms`` terms that are more frequent in the source than in its
    language and differ most.  ``rank`` orders both, largest value first and equal values by item.  A source without
    common terms still takes part; in a language without common terms all distances are 0.
    """
    counts = materialize(term_counts(documents, text_col, lang_col, source_col))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    common = in_lang.where(F.col("documents") >= min_documents).drop("documents")
    kept = materialize(counts.drop("documents").join(common, ["lang", "term"]))

    named = documents.select(*(F.coalesce(name, F.lit("")).alias(to) for name, to in ((lang_col, "lang"), (source_col, "source"))))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("present"))
    terms = kept.select("lang", "term", "lang_n").distinct()
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = named.distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    # A language without common terms has no share to compare, and its sources no distance.
    zero = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    sources = materialize(sources.withColumn("zero", zero))

    shares = kept.join(sources.drop("present"), ["lang", "source"]).withColumns(
        {
            "p": _share(F.col("n"), F.col("total"), F.col("terms")),
            "q": _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")),
        }
    )
    shares = materialize(shares.drop("total", "lang_total", "terms"))
    pairs = _pair_distances(shares, sources).selectExpr(
        "lang", "inline(array(struct(low AS source, high AS item), struct(high AS source, low AS item)))", "value"
    )
    typical = shares.where("p > q").selectExpr("lang", "source", "term AS item", f"{_distance('p', 'q')} AS value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))
        for name, part in (("pair", pairs), ("term", typical))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents table differ, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
