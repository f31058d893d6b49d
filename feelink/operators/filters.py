"""Filters on bound values and key-existence tests, for any table.

``where_values`` keeps rows whose columns equal bound values (a list value
means "one of"), so values never become SQL text.  ``flag_existing`` and
``keep_existing`` test rows against a table of keys with semi-, anti- or
left joins on distinct keys, which Spark plans as hash joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def where_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its bound value (AND-chained)."""
    conditions = [
        F.col(c).isin(list(v)) if isinstance(v, (list, tuple, set, frozenset)) else F.col(c) == F.lit(v)
        for c, v in values.items()
    ]
    return df.filter(reduce(lambda a, b: a & b, conditions)) if conditions else df


def keep_existing(df: DataFrame, keys: DataFrame, on: Sequence[str], exists: bool = True) -> DataFrame:
    """Rows whose key is (or, with ``exists=False``, is not) among ``keys``."""
    return df.join(keys.select(*on), list(on), "left_semi" if exists else "left_anti")


def flag_existing(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str = "exists") -> DataFrame:
    """Every row, with a boolean column telling whether its key is among ``keys``."""
    distinct = keys.select(*on).distinct().withColumn(flag, F.lit(True))
    return df.join(distinct, list(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
