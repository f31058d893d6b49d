"""Stored tables: replacing, failing half way, appending; totals beyond 64 bits; damaged and escaped workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from feelink.functions import whole_total
from feelink.plans import disclosure
from feelink.sources.tables import append_table, overwrite_table, stored_table


def test_replaced_table_keeps_no_old_rows_and_old_results_stay_readable(spark, tmp_path):
    path = str(tmp_path / "t")
    old = overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), path, ["part"])
    overwrite_table(spark.createDataFrame([(3, "a")], "n int, part string"), path, ["part"])
    assert [row.n for row in stored_table(spark, path).collect()] == [3]
    assert old.count() == 2


def test_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), path)
    assert stored_table(spark, path).count() == 3
    assert append_table(spark.range(2), path).count() == 5
    assert stored_table(spark, str(tmp_path / "none")) is None


def test_total_beyond_64_bits_is_null_and_does_not_fail(spark):
    rows = spark.createDataFrame([("a", 2**63 - 1), ("a", 1), ("b", 2**63 - 1), ("b", 5), ("b", -5)], "k string, amount bigint")
    totals = dict(rows.groupBy("k").agg(whole_total("amount")).collect())
    assert totals == {"a": None, "b": 2**63 - 1}


def _damaged(content: bytes, field: int) -> bytes:
    """The workbook with one field overwritten in the directory entry of each of its files."""
    entry = b"PK\x01\x02"
    first, *others = content.split(entry)
    return entry.join([first, *(one[: field - 4] + b"\x63\x00" + one[field - 2 :] for one in others)])


def test_stopped_gate_gives_only_the_error_mail(spark, small_dir):
    mail = disclosure.gate_failure_from_dir(spark, small_dir).collect()
    assert mail and all(row.site_warnings > 0 for row in mail)


def test_any_export_failure_leaves_an_error_status(spark, small_dir, tmp_path, monkeypatch):
    def fail(*_args, **_kwargs):
        raise OSError("the export folder is full")

    monkeypatch.setattr(disclosure, "route_and_export", fail)
    t = disclosure._inputs(spark, small_dir)
    with pytest.raises(OSError, match="full"):
        disclosure.disclosure_run(spark, *t.values(), str(tmp_path), dt.datetime(2025, 1, 31), "in")
    status = stored_table(spark, str(tmp_path / "status_message")).collect()
    assert any("エラー" in str(row) for row in status)
