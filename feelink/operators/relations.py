"""Checks that the keys one table uses find exactly one row in another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Relation(NamedTuple):
    """A table that uses keys of another; ``columns`` maps its key columns to those of the used table."""

    using: DataFrame
    used: DataFrame
    columns: Mapping[str, str]
    required: bool = True


def relation_keys(relations: Sequence[Relation]) -> DataFrame:
    """Each distinct key of each relation, numbered from 1: how many rows use it, how many rows it finds.

    ``key`` is the key as JSON, ``found`` is NULL for a key with a NULL in it, which finds nothing by rule, and ``failed``
    tells whether the key finds several rows, or none where one is required.  Both sides are counted per key before they
    are joined, so frequent keys cost no more than others.
    """

    def keys(number: int, relation: Relation) -> DataFrame:
        names = list(relation.columns)
        using = relation.using.groupBy(names).agg(F.count("*").alias("using_rows"))
        used = relation.used.select([F.col(there).alias(here) for here, there in relation.columns.items()])
        used = used.dropna().groupBy(names).agg(F.count("*").alias("used_rows"))
        filled = reduce(lambda left, right: left & right, [F.col(name).isNotNull() for name in names])
        found = F.when(filled, F.coalesce("used_rows", F.lit(0)))
        failed = (F.col("found") > 1) | (F.lit(relation.required) & (F.col("found") == 0))
        return (
            using.join(used, names, "left")
            .select(F.lit(number).alias("relation"), F.to_json(F.struct(names)).alias("key"), "using_rows", found.alias("found"))
            .withColumn("failed", F.coalesce(failed, F.lit(False)))
        )

    return reduce(DataFrame.unionByName, [keys(number, relation) for number, relation in enumerate(relations, 1)])


def relation_audit(keys: DataFrame, relations: int) -> DataFrame:
    """One row per relation with the number of keys that find one, no or several rows, and whether it passed.

    Keys are counted where they lie; only one row of figures per relation moves.
    """

    def rows(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("using_rows")))

    counted = keys.groupBy("relation").agg(
        rows("found IS NULL").alias("null_rows"),
        F.count("found").alias("keys"),
        F.count_if(F.col("found") == 1).alias("found_one"),
        F.count_if(F.col("found") == 0).alias("found_none"),
        F.count_if(F.col("found") > 1).alias("found_many"),
        rows("failed").alias("failed_rows"),
    )
    numbers = keys.sparkSession.range(1, relations + 1).select(F.col("id").cast("int").alias("relation"))
    figures = numbers.join(counted, "relation", "left").fillna(0)
    return figures.withColumn("passed", F.col("failed_rows") == 0)


def _audit_sql(number: int, using: str, used: str, columns: dict[str, str], required: bool) -> str:
    filled = " AND ".join(f"u.{here} IS NOT NULL" for here in columns)
    equal = " AND ".join(f"o.{there} = u.{here}" for here, there in columns.items())
    return f"""
SELECT {number} AS relation, coalesce(sum(n) FILTER (NOT filled), 0) AS null_rows, count(*) FILTER (filled) AS keys,
       count(*) FILTER (filled AND found = 1) AS found_one, count(*) FILTER (filled AND found = 0) AS found_none,
       count(*) FILTER (filled AND found > 1) AS found_many,
       coalesce(sum(n) FILTER (filled AND (found > 1 OR {required} AND found = 0)), 0) AS failed_rows, failed_rows = 0 AS passed
FROM (SELECT {filled} AS filled, n, (SELECT count(*) FROM {used} o WHERE {equal}) AS found
      FROM (SELECT {", ".join(columns)}, count(*) AS n FROM {using} GROUP BY ALL) u)"""


_POSITION = {name: name for name in ("yearmon", "area_code", "position_code")}

# Check SQL (DuckDB): looks every key up on its own.
RELATION_AUDIT_SQL = "\nUNION ALL".join(
    [
        _audit_sql(1, "lineitem", "orders", {"l_orderkey": "o_orderkey"}, True),
        _audit_sql(2, "orders", "customer", {"o_custkey": "c_custkey"}, True),
        _audit_sql(3, "facility_positions", "position_staff", _POSITION, False),
        _audit_sql(4, "facility_updates", "facilities", {"account_id": "account_id"}, False),
    ]
)
