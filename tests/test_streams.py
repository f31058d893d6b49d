"""Streams take in late files, start from an empty master and survive a batch that runs twice."""

from __future__ import annotations

import os
import time

import pytest

from feelink.operators import cleaning
from feelink.sources.tables import read_table
from feelink.streaming import facility_master, sheet_ingest
from tests.duck import spark_rows

MONTH = 30 * 86_400


def _make_late(folder: str) -> None:
    """Give every file in a folder a time stamp of a month ago."""
    for at, _, names in os.walk(folder):
        for name in names:
            os.utime(os.path.join(at, name), (time.time() - MONTH,) * 2)


def test_sheet_rows_in_late_files_arrive(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "fee_rows")
    for number, part in enumerate(rows.randomSplit([1.0, 1.0], seed=3)):
        part.write.parquet(f"{tmp_path}/in/part-{number}")
        if number:
            _make_late(f"{tmp_path}/in/part-{number}")
        sheet_ingest.start_sheet_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/store", f"{tmp_path}/checkpoint").awaitTermination()
    expected = spark_rows(cleaning.clean_payments(rows))
    assert spark_rows(sheet_ingest.stored_payments(spark, f"{tmp_path}/store")) == expected and expected


@pytest.mark.parametrize("empty", [False, True])
def test_facility_messages_in_late_files_arrive(spark, medium_dir, tmp_path, empty):
    base = read_table(spark, medium_dir, "facilities").limit(0 if empty else 1000)
    messages = read_table(spark, medium_dir, "facility_updates")
    for number, part in enumerate(messages.randomSplit([1.0, 1.0], seed=4)):
        part.write.parquet(f"{tmp_path}/in/part-{number}")
        if number:
            _make_late(f"{tmp_path}/in/part-{number}")
        facility_master.start_facility_master_stream(
            spark, f"{tmp_path}/in", base, f"{tmp_path}/store", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    expected = spark_rows(facility_master.refreshed_master(base, messages))
    assert spark_rows(facility_master.current_master(spark, f"{tmp_path}/store", base)) == expected and expected
