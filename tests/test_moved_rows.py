"""Whole payments move between tasks once per step, however large the tables are."""

from __future__ import annotations

from pyspark.sql import functions as F

from feelink.operators import cleaning, linking, summary
from feelink.schemas import DOCTORS, FACILITIES, FEE_ROWS
from feelink.streaming import sheet_ingest
from tests.duck import spark_rows
from tests.moved import exchanges, fixed_plans, large_tables


def _rows(spark, numbers, blank=(), name="f.xlsx"):
    cells = [(n, "" if n in blank else f"Doctor {n % 7}") for n in numbers]
    return spark.createDataFrame(
        [(name, cleaning.PAYMENT_SHEET, n, "1", payee, None, "Clinic", "D", "T", "C", "5", "1", [], None) for n, payee in cells],
        FEE_ROWS,
    )


def test_cleaning_moves_rows_once(spark):
    with large_tables(spark):
        assert exchanges(cleaning.clean_payments(_rows(spark, range(2, 9))), "title") <= 1


def test_only_repeated_uploads_move_to_be_cleaned(spark):
    once, twice = _rows(spark, range(2, 9)), _rows(spark, range(2, 9), name="twice.xlsx")
    mixed = once.unionByName(twice).unionByName(twice)
    with fixed_plans(spark):
        assert exchanges(cleaning.clean_payments(once), "title") == 0
        assert exchanges(cleaning.clean_payments(mixed), "title") == 1
    with large_tables(spark):
        cleaned = cleaning.clean_payments(mixed)
        assert exchanges(cleaned, "title", reused=False) == 1
        assert cleaned.count() == 14


def test_cutoffs_at_the_ends_of_stretches_and_blocks(spark):
    long = cleaning.START_ROW + cleaning.BLOCK_ROWS
    stretch = cleaning.START_ROW + cleaning.STRETCH_ROWS
    files = {
        "whole": (range(2, long + 1), (), long - 1, None),
        "gap after a full stretch": ([*range(2, stretch), *range(stretch + 1, 200)], (), stretch - 2, "missing_row"),
        "stretch missing": ([*range(2, stretch), *range(stretch + 60, 200)], (), stretch - 2, "missing_row"),
        "first row missing": (range(3, 9), (), 0, "missing_row"),
        "blank in a later block": (range(2, long + 9), (long + 3,), long + 1, "blank_name"),
        "blank before a gap": ([2, 3, 4, 6], (4,), 2, "blank_name"),
    }
    rows = None
    for name, (numbers, blank, _, _) in files.items():
        part = _rows(spark, numbers, blank, name)
        rows = part if rows is None else rows.unionByName(part)
    kept = {row.source_file: row["count"] for row in cleaning.clean_payments(rows.unionByName(rows)).groupBy("source_file").count().collect()}
    assert kept == {name: n for name, (_, _, n, _) in files.items() if n}
    report = {row.source_file: (row.rows_kept, row.cause) for row in cleaning.sheet_cutoff_report(rows).collect()}
    assert report == {name: (n, cause) for name, (_, _, n, cause) in files.items()}


def test_linking_moves_payments_once(spark):
    payments = cleaning.clean_payments(_rows(spark, range(2, 30)))
    doctors = spark.createDataFrame([("d", "000001", "Doctor 1", None, 0)], DOCTORS)
    facilities = spark.createDataFrame([(1, "12", "34", "Clinic", None, None, 0)], FACILITIES)
    stored = spark.createDataFrame(payments.collect(), payments.schema)
    with large_tables(spark):
        linked = linking.link_masters(stored, doctors, facilities)
        assert exchanges(linked, "title") == 1
        assert linked.count() == 28


def test_stream_stores_only_cells_of_payments(spark, tmp_path):
    sheet_ingest.merge_batch(_rows(spark, range(2, 9)), 0, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/raw")
    assert set(stored.columns) == {*sheet_ingest.RAW_COLUMNS, "file_bucket", "batch"}
    assert sheet_ingest.stored_payments(spark, str(tmp_path)).count() == 7


def test_summary_of_payment_groups(spark):
    payments = cleaning.clean_payments(_rows(spark, range(2, 90), name="a").unionByName(_rows(spark, range(2, 50), name="b")))
    payments = payments.withColumn("site_code", F.lit("1234"))
    names = [("d1", "000001", "Doctor 1", "K", 0), ("d2", "000001", "Doctor 2", None, None), ("d3", "000007", "Doctor 3", None, 0)]
    doctors = spark.createDataFrame(names, DOCTORS)
    facilities = spark.createDataFrame([(1, "12", "34", "Clinic", None, None, 0)], FACILITIES)
    groups = linking.payment_groups(payments)
    assert groups.count() == 7
    for by_code in (False, True):
        of_groups, of_rows = (
            summary.payment_summary(linking.link_masters(rows, doctors, facilities), by_code) for rows in (groups, payments)
        )
        assert spark_rows(of_groups) == spark_rows(of_rows)
        assert of_groups.count() > 0
    with large_tables(spark):
        assert exchanges(linking.link_masters(groups, doctors, facilities), "source_file") == 0
