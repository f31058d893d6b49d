"""Saving lists of rows to any table, and browsing any table page by page, against plain Python."""

from __future__ import annotations

import random

import pytest

from feelink.operators import paging
from feelink.operators.paging import rows_between, table_page

SCHEMA = "id long, name string, town string, at int"


def _saved(table: list[tuple], rows: list[tuple]) -> tuple[dict, list]:
    held, report = {row[0]: list(row[1:]) for row in table}, []
    for seq, (key, name, at) in enumerate(sorted(rows, key=lambda row: row[2]), 1):
        if not key:
            key, outcome = max(held, default=0) + 1, "inserted"
            held[key] = [name, None, at]
        elif key in held:
            outcome = "updated"
            held[key][0], held[key][2] = name, at
        else:
            outcome = "ignored"
        report.append((seq, outcome, key))
    return held, report


@pytest.mark.parametrize("near", [10_000, 7])
def test_pages_equal_slices_of_a_sorted_list(spark, monkeypatch, near):
    monkeypatch.setattr(paging, "NEAR_AN_END", near)
    rnd = random.Random(1)
    rows = [(at, rnd.choice((None, "a", "B", "é")), None, rnd.choice((None, 1, 2))) for at in range(100)]
    table = spark.createDataFrame(rows, SCHEMA)
    ordered = sorted(rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[1] is None, (row[1] or "").encode(), row[0]))
    for first, last in ((1, 5), (41, 60), (96, 120), (101, 105)):
        found = rows_between(table, ["-at", "name", "id"], first, last, len(rows)).collect()
        assert sorted((row.pos, row.id) for row in found) == [
            (first + at, row[0]) for at, row in enumerate(ordered[first - 1 : last])
        ]


def test_last_page_and_pages_of_nothing(spark):
    table = spark.createDataFrame([(at, None, None, None) for at in range(7)], SCHEMA)
    last = table_page(table, ["id"], None, 3, ["id", "name"]).first()
    assert tuple(last)[:4] == (3, 3, 7, 3) and [tuple(item) for item in last["items"]] == [(7, ["6", None])]
    assert tuple(table_page(table.limit(0), ["id"], None, 3, ["id"]).first()) == (1, 3, 0, 0, [])
    assert table_page(table, ["id"], 4, 3, ["id"]).first()["items"] == []
