"""Pages of any table in a given order, without sorting all of it for each one.

A page near either end is found by keeping only the rows up to it.  For pages further in, the table is stored once in order,
split into files; the counts of the files tell which one or two hold the page, and only those are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feelink.session import materialize

# A page that ends within this many rows from either end needs no sorted copy of the table.
NEAR_AN_END = 10_000


def page_order(by: Sequence[str], backwards: bool = False) -> list[Column]:
    """Sort columns from names; a leading ``-`` sorts downwards.  NULL comes last in either direction."""
    columns = []
    for name in by:
        column, down = F.col(name.removeprefix("-")), name.startswith("-")
        if backwards:
            columns.append(column.asc_nulls_first() if down else column.desc_nulls_first())
        else:
            columns.append(column.desc_nulls_last() if down else column.asc_nulls_last())
    return columns


def _file_counts(stored: DataFrame) -> list[tuple[str, int]]:
    """Files of a table written in order, with their number of rows: one entry per partition of the write."""
    counts = stored.groupBy(F.col("_metadata.file_path").alias("path")).count().collect()
    return sorted((row["path"], row["count"]) for row in counts)


def rows_between(table: DataFrame, by: Sequence[str], first: int, last: int, total: int, pos_col: str = "pos") -> DataFrame:
    """The rows at positions ``first`` to ``last`` of a table of ``total`` rows, with their position.

    Rows that are equal in ``by`` may take each other's place.
    """
    last = min(last, total)
    if last < first:
        return table.limit(0).withColumn(pos_col, F.lit(0).cast("bigint"))
    backwards = total - first < last
    reach = total - first + 1 if backwards else last
    if reach <= NEAR_AN_END:
        order = page_order(by, backwards)
        place = F.row_number().over(Window.orderBy(*order))  # over the few rows up to the page
        pos = (total + 1 - place if backwards else place).cast("bigint")
        return table.orderBy(*order).limit(reach).withColumn(pos_col, pos).where(F.col(pos_col).between(first, last))
    order = page_order(by)
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(table.repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    parts, before = [], 0
    for path, count in _file_counts(stored):
        if before < last and before + count >= first:
            pos = (F.col("_metadata.row_index") + before + 1).cast("bigint")
            part = table.sparkSession.read.schema(table.schema).parquet(path).select("*", pos.alias(pos_col))
            parts.append(part.where(F.col(pos_col).between(first, last)))
        before += count
    return reduce(DataFrame.unionByName, parts)


def table_page(table: DataFrame, by: Sequence[str], page: int | None, items_per_page: int, keys: Sequence[str]) -> DataFrame:
    """One row for a requested page: its number, the total items and pages, and the page's rows in order.

    ``page`` starts at 1; None asks for the last page, which is page 1 of an empty table.  Each item has its position in the
    whole order and the ``keys`` of its row as text.  A page past the end has no items.
    """
    if items_per_page < 1 or (page is not None and page < 1):
        raise ValueError("pages and items per page start at 1")
    total = table.count()
    pages = -(-total // items_per_page)
    page = max(pages, 1) if page is None else page
    slim = table.select(*dict.fromkeys([name.removeprefix("-") for name in by] + list(keys)))
    rows = rows_between(slim, by, (page - 1) * items_per_page + 1, page * items_per_page, total)
    items = F.struct("pos", F.array(*(F.col(key).cast("string") for key in keys)).alias("row_key"))
    numbers = {"page": page, "items_per_page": items_per_page, "total_items": total, "total_pages": pages}
    return rows.agg(F.sort_array(F.collect_list(items)).alias("items")).select(
        *(F.lit(value).cast("bigint").alias(name) for name, value in numbers.items()), "items"
    )
