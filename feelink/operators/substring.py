"""Substring search of facility names, by equality on pieces of the names.

A sheet's facility name is a search term: a facility is a candidate when its
official name matches ``'%' + term + '%'`` (``%`` and ``_`` inside the term are
wildcards, a backslash is literal, case counts), or, with ``literal=True``,
when the name simply contains the term.

A term without wildcards is looked up by its anchor: its first 1, 2, 4, 8 or 16
characters, whichever are the most it has.  Names are cut into their pieces of
these five lengths, an equality join brings terms and names with the same piece
together, and only those pairs are compared.  A name thus gives at most five
pieces per character, held as hashes, whatever terms are searched for.

A term with wildcards is joined on its *rarest* gram (a bigram, a character,
or the empty string, which every name holds) to the names with that gram, and
only those pairs are verified with the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import like_pattern

WILDCARDS = "[%_]"
ANCHOR_LENGTHS = (1, 2, 4, 8, 16)


def name_matches(name: Column, term: Column, literal: bool = False) -> Column:
    """The candidate test itself."""
    if literal:
        return F.coalesce(F.contains(name, F.coalesce(term, F.lit(""))), F.lit(False))
    return F.coalesce(F.like(name, like_pattern(term)), F.lit(False))


def _split_terms(terms: DataFrame, literal: bool) -> tuple[DataFrame, DataFrame]:
    """The non-NULL terms without and with wildcards."""
    known = terms.select("term").filter(F.col("term").isNotNull())
    wild = F.lit(False) if literal else F.col("term").rlike(WILDCARDS)
    return known.filter(~wild), known.filter(wild)


def _anchor(term: Column) -> Column:
    """Hash of the term's first characters, as many as the greatest anchor length that it has."""
    length = F.lit(0)
    for known in ANCHOR_LENGTHS:
        length = F.when(F.length(term) >= known, known).otherwise(length)
    return F.xxhash64(F.substring(term, F.lit(1), length))


def _plain_pairs(plain: DataFrame, named: DataFrame) -> DataFrame:
    """The terms without wildcards, each with every facility whose name holds it, and all columns of both."""
    name = F.col("name")

    def pieces(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(name) - length + 1)
        hashes = F.transform(starts, lambda at: F.xxhash64(F.substring(name, at, F.lit(length))))
        return F.when(F.length(name) >= length, hashes).otherwise(F.array().cast("array<bigint>"))

    hashes = F.array_distinct(F.concat(F.array(F.xxhash64(F.lit(""))), *map(pieces, ANCHOR_LENGTHS)))
    posting = named.select("account_id", F.explode(hashes).alias("anchor"))
    near = posting.join(plain.select("term", _anchor(F.col("term")).alias("anchor")), "anchor").select("term", "account_id")
    return near.join(named, "account_id").filter(F.contains("name", "term"))


def _grams(text: Column) -> Column:
    """The empty string and the distinct characters and bigrams of a string."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    grams = F.transform(starts, lambda at: F.array(F.lit(""), F.substring(text, at, 1), F.substring(text, at, 2)))
    return F.array_distinct(F.flatten(grams))


def _wildcard_pairs(wild: DataFrame, named: DataFrame) -> DataFrame:
    """``(term, account_id)`` for the terms with wildcards."""
    posting = named.select("account_id", "name", F.explode(_grams(F.col("name"))).alias("gram"))
    frequency = posting.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    # A gram that no name holds means the term has no candidate at all.
    rarest = (
        wild.select("term", F.explode(F.flatten(F.transform(F.split("term", WILDCARDS), _grams))).alias("gram"))
        .join(frequency, "gram", "left")
        .groupBy("term")
        .agg(F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram")).alias("pick"))
        .filter("pick.names > 0")
        .select("term", "pick.gram")
    )
    return posting.join(rarest, "gram").filter(name_matches(F.col("name"), F.col("term"))).select("term", "account_id")


def candidate_pairs(terms: DataFrame, facilities: DataFrame, literal: bool = False) -> DataFrame:
    """All ``(term, facility)`` pairs where the facility's name matches the term.

    ``terms`` has a ``term`` column of distinct non-NULL strings;
    ``facilities`` has distinct ``account_id`` and ``name`` plus any other
    columns, which are carried into the result.  Facilities without a name
    never match.
    """
    named = facilities.filter(F.col("name").isNotNull())
    plain, wild = _split_terms(terms, literal)
    pairs = _plain_pairs(plain, named)
    return pairs if literal else pairs.unionByName(_wildcard_pairs(wild, named).join(named, "account_id"))
