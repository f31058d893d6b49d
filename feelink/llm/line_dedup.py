"""Remove passages that repeat across documents, whole and wherever they stand.

A hash rolls over the lines of a text, always over as many lines as hold some 25 words.  Where it repeats, the lines stand
elsewhere too; where it does not, the text is cut.  These cuts depend on the lines around them alone, so passages are cut
alike in every document, whatever stands before them.  A chunk between two cuts is removed if it holds over 50 words and each
stretch of it, compared as text, stands in an earlier place.  Shorter repeats, such as closing brackets or answers in a
dialogue, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.session import materialize

# A chunk is removed if it holds more words than this.
PASSAGE_WORDS = 50
# Words under the rolling hash.  Every line of a passage lies in a stretch of this size inside the passage, because one of
# its two sides has half the words.
ROLLED_WORDS = 25
# Scripts without spaces: so many characters weigh as much as a word.
WORD_CHARS = 10

_BLANK = r"\x20\x09-\x0D"


def line_chunks(text: Column) -> Column:
    """Lines of a text, each with the blank lines after it, as an array of strings; joined by line ends they give the text.

    A null text is cut like an empty one, into one empty chunk.
    """
    return F.split(F.coalesce(text, F.lit("")), rf"\n(?=[\x20\x09\x0B-\x0D]*+[^{_BLANK}])")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used: as the element of an array of one."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sizes(lines: Column) -> Column:
    """Words of each line, at least 1 for each line with text."""

    def size(line: Column) -> Column:
        words = F.size(F.split(line, f"[{_BLANK}]++"))
        return F.when(line == "", 0).otherwise(F.greatest(words, F.ceil(F.length(line) / WORD_CHARS)))

    return F.transform(lines, size)


def _stretches(chunks: Column) -> Column:
    """The stretches of lines that the hash rolls over: place of the first and the last line, and their text.

    From every line one stretch leads forwards and one backwards, to the line that completes ``ROLLED_WORDS`` words.
    Outer white space and blank lines do not count.
    """

    def reach(sizes: Column) -> Column:
        """How many of the first sizes make up the words, null if all do not."""
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("lines"))

        def enough(state: Column) -> Column:
            return state["words"] >= ROLLED_WORDS

        def step(state: Column, size: Column) -> Column:
            longer = F.struct((state["words"] + size).alias("words"), (state["lines"] + 1).alias("lines"))
            return F.when(enough(state), state).otherwise(longer)

        return F.aggregate(sizes, start, step, lambda state: F.when(enough(state), state["lines"]))

    def place(first: Column, last: Column) -> Column:
        """Both lines in one number, which is null if either is."""
        return F.shiftleft(first.cast("long"), 32) + last

    def of(lines: Column, sizes: Column) -> Column:
        def both_ways(size: Column, at: Column) -> Column:
            # All lines but a blank first one hold a word, so one more than ROLLED_WORDS always suffice.
            ahead = at + reach(F.slice(sizes, at + 1, ROLLED_WORDS + 1)) - 1
            start = F.greatest(at - ROLLED_WORDS, F.lit(0))
            behind = at - reach(F.reverse(F.slice(sizes, start + 1, at - start + 1))) + 1
            whole = F.array(place(at, at))
            return F.when(size >= ROLLED_WORDS, whole).otherwise(F.array(place(at, ahead), place(behind, at)))

        def stretch(place: Column) -> Column:
            first, last = F.shiftright(place, 32).cast("int"), place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
            text = F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")
            return F.struct(first.alias("first"), last.alias("last"), text.alias("text"))

        places = F.array_distinct(F.flatten(F.transform(sizes, both_ways)))
        return F.transform(F.array_compact(places), stretch)

    lines = F.transform(chunks, lambda chunk: F.btrim(chunk, F.lit(" \t\n\x0b\f\r")))
    return _once(lines, lambda lines: _once(_sizes(lines), lambda sizes: of(lines, sizes)))


def _joined(places: Column) -> Column:
    """Overlapping and neighbouring stretches, joined to chunks of ``first`` and ``last`` line."""
    none = F.array().cast("array<struct<first:int,last:int>>")
    state = F.struct(F.lit(-2).alias("first"), F.lit(-2).alias("last"), none.alias("done"))

    def closed(state: Column) -> Column:
        chunk = F.struct(state["first"].alias("first"), state["last"].alias("last"))
        return F.when(state["last"] < 0, state["done"]).otherwise(F.array_append(state["done"], chunk))

    def step(state: Column, place: Column) -> Column:
        longer = F.struct(state["first"].alias("first"), F.greatest(state["last"], place["last"]).alias("last"), state["done"].alias("done"))
        fresh = F.struct(place["first"].alias("first"), place["last"].alias("last"), closed(state).alias("done"))
        return F.when(place["first"] <= state["last"] + 1, longer).otherwise(fresh)

    return F.aggregate(F.sort_array(places), state, step, closed)


def without_repeated_passages(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_chunks",
) -> DataFrame:
    """Documents with all their columns, their text without the passages that stand in a document of smaller id.

    A passage is a run of lines, or a single line, of more than ``passage_words`` words.  Within one document only its first
    copy stays; copies that overlap it stay too.  ``removed_col`` counts the lines taken from a document and replaces a
    column of that name.  Every row is a document of its own; those without an id come last.  A null text stays null.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    chunks = F.when(F.col(text_col).isNotNull(), line_chunks(F.col(text_col)))
    # Stored, so that a row has the same number in every step.
    cut = materialize(
        documents.withColumns({"__order": order, "__row": F.monotonically_increasing_id(), text_col: chunks})
    )
    spread = cut.select("__order", "__row", F.explode(_stretches(F.col(text_col))).alias("piece"))
    pieces = spread.select(
        F.xxhash64("piece.text").alias("hash"),
        F.unhex(F.sha2("piece.text", 256)).alias("digest"),
        F.struct("__order", "__row", "piece.first").alias("place"),
        "piece.last",
    )
    # Short hashes tell which pieces may repeat; only those are compared by a digest that stands for their text.
    # Each side is stored, so that the joins shuffle both themselves and can split the rows of a very common passage.
    repeated = materialize(pieces.groupBy("hash").count().where("count > 1").select("hash"))
    suspects = materialize(pieces.join(repeated, "hash", "left_semi").drop("hash"))
    first = F.min(F.struct("place", "last")).alias("original")
    originals = materialize(suspects.groupBy("digest").agg(first, F.count("*").alias("copies")))
    apart = "place.__row <> original.place.__row OR place.first > original.last"
    copies = suspects.join(originals.where("copies > 1"), "digest").where("place > original.place").where(apart)
    taken = copies.groupBy("place.__row").agg(F.collect_list(F.struct("place.first", "last")).alias("__copied"))

    def is_passage(chunk: Column) -> Column:
        lines = F.slice(text_col, chunk["first"] + 1, chunk["last"] - chunk["first"] + 1)
        return F.aggregate(_sizes(lines), F.lit(0).cast("long"), lambda words, size: words + size) > passage_words

    passages = F.filter(_joined(F.col("__copied")), is_passage)
    removed = F.flatten(F.transform(passages, lambda chunk: F.sequence(chunk["first"], chunk["last"])))
    places = F.sequence(F.lit(0), F.size(text_col) - 1)
    kept = F.transform(F.array_except(places, removed), lambda at: F.get(text_col, at))
    return (
        cut.join(taken, "__row", "left")
        .withColumn("__kept", F.when(F.col("__copied").isNull(), F.col(text_col)).otherwise(kept))
        .withColumn(removed_col, F.when(F.col(text_col).isNull(), 0).otherwise(F.size(text_col) - F.size("__kept")))
        .withColumn(text_col, F.array_join("__kept", "\n"))
        .select(*(name for name in documents.columns if name != removed_col), removed_col)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages it shares with earlier ones, and how many chunks it lost."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_passages(documents).select("doc_id", "text", "removed_chunks")
