"""Mix sources to given weights without repeating any document too often.

Each source gets a target in words by its weight.  A source that would be read more than ``max_epochs`` times stops there,
and what it cannot give is shared again among the others.  A target of 1.3 times a source's words takes every document
once and a seeded choice of documents, with three tenths of the words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelink.session import materialize

# How often a source is read at most, and the words of the mix as a share of all words.
MAX_EPOCHS = 2.0
MIX_SHARE = 1.5
SEED = 17
# Weights of the sources in alphabetical order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)

# Documents are drawn by a number of 62 bits.  Its highest 10 cut a source into parts, of which only the one where the choice
# ends is ordered document by document.
_DRAW_BITS, _PART_BITS = 62, 10
_LOW_BITS = _DRAW_BITS - _PART_BITS

_SPACES = r"[\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Words of a text, which ASCII white space separates; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, _SPACES))).cast("long")


def share_out(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target``, from its ``weight`` and ``source_size``.

    A source whose part of ``total`` is above ``max_epochs`` times its size is held there, and the rest is shared among the
    others by weight, until none is above.  If all sources together cannot give ``total``, each gives its most.
    """
    most, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight").cast("double")
    rate, held = 0.0, -1
    while True:
        full = weight * rate >= most
        state = sources.agg(
            F.count_if(full).alias("held"),
            F.sum(F.when(full, most).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("weight"),
        ).first()
        if state.held == held:
            return sources.withColumn("target", F.when(full, most).otherwise(weight * rate))
        if not state.weight:
            return sources.withColumn("target", F.when(weight > 0, most).otherwise(0.0))
        # The rate never falls, so a source once held stays so.
        rate, held = max(rate, (total - state.given) / state.weight), state.held


def _last_choice(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how often it is taken whole (``epochs``), and the ``cut`` below which drawn documents are taken again."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", whole).withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size"))
    part = F.shiftright("draw", _LOW_BITS)
    parts = drawn.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    end = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    passed = parts.withColumn("end", end).join(
        targets.select(F.col("source").alias("of"), "extra"), F.col("source").eqNullSafe(F.col("of"))
    )
    last = passed.where("end > extra").groupBy("source").agg(
        F.min(F.struct("part", (F.col("end") - F.col("words")).alias("begin"), "extra")).alias("last")
    )
    last = materialize(last.select(F.col("source").alias("of"), "last.*"))
    inside = drawn.join(last, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("part")))
    # A document belongs to the choice if its middle lies within the words to take.
    until = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) + F.col("begin")
    cut = F.min(F.when(F.col("until") - F.col("size") / 2 > F.col("extra"), F.col("draw")))
    cuts = inside.withColumn("until", until).groupBy("source").agg(
        F.coalesce(cut, F.shiftleft(F.max("part") + 1, _LOW_BITS)).alias("cut")
    )
    cuts = cuts.withColumnRenamed("source", "of")
    joined = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    # Without any part that exceeds the words to take, all documents are taken again.
    chosen = F.when(F.col("extra") > 0, F.coalesce("cut", F.lit(1 << _DRAW_BITS))).otherwise(0)
    return joined.withColumn("cut", chosen).drop("extra")


def with_repeats(
    documents: DataFrame,
    weights: DataFrame,
    mix_share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add to every document how often the mix takes it (``repeats``), with ``size``, ``source_size`` and ``target`` in words.

    ``weights`` has one row with ``source`` and ``weight`` for each source; documents of other sources are not taken.  A null
    source is a source of its own.  The choice follows from the seed, ids and texts alone, so it is the same in every run;
    rows equal in both are taken equally often.  The added columns replace columns with their names.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit((1 << _DRAW_BITS) - 1))
    marks = {"size": word_count(F.col(text_col)), "draw": draw}
    drawn = materialize(documents.select(F.col(source_col).alias("source"), *(mark.alias(name) for name, mark in marks.items())))
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.col("source").alias("of"), "weight")
    sources = materialize(
        sizes.join(weighed, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")
        )
    )
    total = mix_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    plan = materialize(_last_choice(drawn, share_out(sources, total, max_epochs)))
    plan = plan.select(*(F.col(name).alias(f"__{name}") for name in ("source", "source_size", "target", "epochs", "cut")))
    again = (F.col("__draw") < F.col("__cut")).cast("long")
    added = {
        "size": F.col("__size"),
        "source_size": F.col("__source_size"),
        "target": F.col("__target"),
        "repeats": F.col("__epochs") + again,
    }
    marked = documents.withColumns({f"__{name}": mark for name, mark in marks.items()})
    return marked.join(plan, F.col(source_col).eqNullSafe(F.col("__source"))).select(
        *(name for name in documents.columns if name not in added), *(value.alias(name) for name, value in added.items())
    )


def mixed_documents(documents: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document with its columns, as many times as ``with_repeats`` takes it."""
    planned = with_repeats(documents, weights, **settings).where("repeats > 0")
    return planned.withColumn("repeats", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(*documents.columns)


def cycled_weights(documents: DataFrame, cycle: tuple[float, ...] = SOURCE_WEIGHTS, source_col: str = "source") -> DataFrame:
    """Weights for all sources in code point order, null last, taken from ``cycle`` again and again."""
    sources = documents.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_repeats(documents, cycled_weights(documents)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
