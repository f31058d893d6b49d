"""Find stretches of text that repeat themselves, such as a sentence or menu copied four times or more in a row.

A run is a stretch of words in which each word equals the one a period later, as long as possible.  Any run holds two
neighbouring points of a grid of twice its period with equal words, so those pairs are the candidates, and a grammar of the
texts (see ``recompression``) tells exactly how far each one extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelink.llm.recompression import Grammar

# A run repeats its period this often and has this many words at least.
MIN_REPEATS = 4
MIN_WORDS = 6
# Words of several texts searched at once, exceeded only by longer single texts; it bounds memory, not results.
BATCH_WORDS = 1 << 18
# Grid points tried at once.
BATCH_POINTS = 1 << 21

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_TYPE = "runs array<struct<start: long, length: long, period: long>>, text string"


def _candidates(words: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points whose word recurs one and two periods later, with the period.

    ``reach[period]`` tells how many words belong to texts long enough for a run of that period; those come first.
    """
    periods = np.arange(1, len(reach))
    counts = np.maximum(0, -(-(np.minimum(reach[1:], len(words) - 2 * periods)) // (2 * periods)))
    totals = np.cumsum(counts)
    done = 0
    while done < len(periods):
        before = totals[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(totals, before + BATCH_POINTS, side="right")))
        period = np.repeat(periods[done:upto], counts[done:upto])
        first = np.repeat(totals[done:upto] - counts[done:upto] - before, counts[done:upto])
        at = (np.arange(len(period)) - first) * 2 * period
        recurs = words[at] == words[at + period]
        at, period = at[recurs], period[recurs]
        recurs = words[at] == words[at + 2 * period]
        yield at[recurs], period[recurs]
        done = upto


def find_runs(lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Runs of several texts as rows of start, length and period, by start and then period.

    ``words`` holds the texts' words as numbers, longest text first, each text followed by a number of its own; ``lengths`` counts
    the words of each text.
    """
    longest = int(lengths[0]) // MIN_REPEATS if len(lengths) else 0
    texts = np.searchsorted(-lengths, -MIN_REPEATS * np.arange(longest + 1), side="right")
    reach = np.concatenate(([0], np.cumsum(lengths + 1)))[texts]
    grammar, found = None, [np.empty((0, 3), dtype=np.int64)]
    for at, period in _candidates(words, reach):
        if len(at) == 0:
            continue
        grammar = grammar or Grammar(words)
        before = grammar.common_before(at, at + period)
        length = before + period + grammar.common_after(at, at + period)
        long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([at - before, length, period], axis=1)[long_enough])
    # A stretch also has the multiples of its period; the smallest one counts.
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, list[int], list[bytes]]:
    """The runs of texts given as words, how many each text has, and the texts without the repetitions.

    Of each run only the first period stays.  The words left are joined by single spaces.
    """
    order = sorted(range(len(texts)), key=lambda at: -len(texts[at]))
    lengths = np.array([len(texts[at]) for at in order], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    words = [word for at in order for word in (*texts[at], at)]  # a text's place closes it
    numbers = dict(zip(words, range(len(words))))
    found = find_runs(lengths, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    edges = np.searchsorted(found[:, 0], starts)
    runs, kept = [found[:0]] * len(texts), list(map(b" ".join, texts))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        at = order[number]
        runs[at] = own = found[edges[number] : edges[number + 1]] - (starts[number], 0, 0)
        change = np.zeros(len(texts[at]) + 1, dtype=np.int64)
        np.add.at(change, own[:, 0] + own[:, 2], 1)
        np.add.at(change, own[:, 0] + own[:, 1], -1)
        kept[at] = b" ".join([texts[at][left] for left in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])
    return np.concatenate([found[:0], *runs]), [len(own) for own in runs], kept


def _batches(values: pa.Array) -> Iterator[list[list[bytes]]]:
    """The texts as words, in batches to search together."""
    batch, total = [], 0
    for value in values:
        words = (value.as_py() or "").encode().split()
        if batch and total + len(words) > BATCH_WORDS:
            yield batch
            batch, total = [], 0
        batch.append(words)
        total += len(words) + 1
    if batch:
        yield batch


def repetitions(text: Column) -> Column:
    """Struct column of a text's ``runs`` (start, length and period in words) and its ``text`` without the repetitions.

    Words are what ASCII white space separates, numbered from 0.  Every run of at least four periods and six words is
    found, under its smallest period; runs may overlap.  A null text has no words and becomes an empty text.
    """

    @F.arrow_udf(RUNS_TYPE)
    def search(values: pa.Array) -> pa.Array:
        runs, counts, kept = [np.empty((0, 3), dtype=np.int64)], [0], []
        for batch in _batches(values):
            found, sizes, texts = text_runs(batch)
            runs.append(found)
            counts += sizes
            kept += texts
        flat, offsets = np.concatenate(runs), np.cumsum(counts, dtype=np.int32)
        columns = [pa.array(np.ascontiguousarray(flat[:, number])) for number in range(3)]
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE)))
        return pa.StructArray.from_arrays([listed, pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "text"])

    return search(text)


def without_repetitions(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all their columns; of each run in a text only the first period stays.  Null texts stay null."""
    shorter = F.when(F.col(text_col).isNotNull(), repetitions(F.col(text_col))["text"])
    return documents.withColumn(text_col, shorter)


def repetition_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the text without repetitions.

    Of equally long runs the first one, then the one with the smallest period, is shown; its columns are null if there is none.
    ``exponent_milli`` is how often the longest run repeats its period, in thousandths.
    """
    found = documents.select(F.col(id_col).alias("doc_id"), repetitions(F.col(text_col)).alias("found"))
    runs = F.col("found.runs")
    by_length = F.transform(
        runs, lambda run: F.struct((-run["length"]).alias("rank"), run["start"].alias("start"), run["period"].alias("period"))
    )
    listed = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.array_min(by_length).alias("longest"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("found.text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        (-F.col("longest.rank")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-longest.rank * 1000 div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
