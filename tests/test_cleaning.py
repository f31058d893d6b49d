"""Cleaning: sheet selection, cutoff, lenient cells, and their reports."""

from __future__ import annotations

import pytest

from feelink.operators import cleaning
from feelink.sources.tables import read_table
from tests.duck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_payments_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = cleaning.clean_payments(read_table(spark, data_dir, "fee_rows"))
    assert_same(df, duck(data_dir), cleaning.CLEAN_PAYMENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoff_report_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = cleaning.sheet_cutoff_report(read_table(spark, data_dir, "fee_rows"))
    assert_same(df, duck(data_dir), cleaning.SHEET_CUTOFF_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_failures_and_categories_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fee_rows = read_table(spark, data_dir, "fee_rows")
    con = duck(data_dir)
    assert_same(cleaning.amount_parse_failures(fee_rows), con, cleaning.AMOUNT_PARSE_FAILURES_SQL)
    assert_same(
        cleaning.payments_by_category(cleaning.clean_payments(fee_rows)), con, cleaning.PAYMENTS_BY_CATEGORY_SQL
    )


def test_dedupe_matches_sql(spark, odd_dir):
    df = cleaning.dedupe_uploads(read_table(spark, odd_dir, "fee_rows"))
    assert_same(df, duck(odd_dir), cleaning.DEDUPE_UPLOADS_SQL)


def _raw(spark, rows):
    cols = "source_file STRING, sheet_name STRING, sheet_row BIGINT, payee_code STRING, payee_name STRING, " \
        "site_code STRING, site_name STRING, dept STRING, title STRING, category STRING, amount STRING, " \
        "reported_count STRING"
    return spark.createDataFrame(rows, cols)


def test_cutoff_rules(spark):
    s = "支払明細"
    rows = [
        # f1: an all-space name does not cut; the empty name at row 5 does.
        ("f1", s, 1, "code", "name", None, None, None, None, None, "amount", "count"),
        ("f1", s, 2, "1", "A", None, None, None, None, None, "10", "1"),
        ("f1", s, 3, "1", "   ", None, None, None, None, None, "10", "1"),
        ("f1", s, 4, "1", "B", None, None, None, None, None, "10", "1"),
        ("f1", s, 5, "1", "", None, None, None, None, None, "10", "1"),
        ("f1", s, 6, "1", "C", None, None, None, None, None, "10", "1"),
        # f2: row 4 is missing, so rows 4 and later are dropped.
        ("f2", s, 2, "1", "A", None, None, None, None, None, "10", "1"),
        ("f2", s, 3, "1", "A", None, None, None, None, None, "10", "1"),
        ("f2", s, 3, "1", "A", None, None, None, None, None, "10", "1"),
        ("f2", s, 5, "1", "A", None, None, None, None, None, "10", "1"),
        # f3: no end marker at all.
        ("f3", s, 2, "1", "A", None, None, None, None, None, "10", "1"),
        # f4: row 2 is missing.
        ("f4", s, 3, "1", "A", None, None, None, None, None, "10", "1"),
        # another sheet is ignored
        ("f5", "備考", 2, "1", "A", None, None, None, None, None, "10", "1"),
    ]
    report = {r.source_file: r for r in cleaning.sheet_cutoff_report(_raw(spark, rows)).collect()}
    assert set(report) == {"f1", "f2", "f3", "f4"}
    assert (report["f1"].cutoff_row, report["f1"].cause, report["f1"].rows_kept, report["f1"].rows_dropped) == (5, "blank_name", 3, 2)
    assert (report["f2"].cutoff_row, report["f2"].cause, report["f2"].rows_kept, report["f2"].rows_dropped) == (4, "missing_row", 2, 1)
    assert (report["f3"].cutoff_row, report["f3"].cause, report["f3"].rows_kept) == (None, None, 1)
    assert (report["f4"].cutoff_row, report["f4"].cause, report["f4"].rows_kept) == (2, "missing_row", 0)
    kept = sorted((r.source_file, r.sheet_row, r.row_id) for r in cleaning.clean_payments(_raw(spark, rows)).collect())
    assert kept == [("f1", 2, 0), ("f1", 3, 1), ("f1", 4, 2), ("f2", 2, 0), ("f2", 3, 1), ("f3", 2, 0)]


def test_lenient_cells(spark):
    s = "支払明細"
    cases = [
        ("1,000", "2147483648", 0, 0),
        (" +12 ", "7", 12, 7),
        ("1E+15", "n/a", 0, 0),
        ("1500.5", " -3", 0, -3),
        ("¥12000", "", 0, 0),
        ("99999999999999999999", "0", 0, 0),
        ("-9223372036854775808", "2147483647", -9223372036854775808, 2147483647),
        (None, None, 0, 0),
    ]
    rows = [("f", s, i + 2, "1234567" if i == 0 else "12", "N", "", "", "", "", "", a, c) for i, (a, c, _, _) in enumerate(cases)]
    got = {r.sheet_row: r for r in cleaning.clean_payments(_raw(spark, rows)).collect()}
    for i, (_, _, amount, count) in enumerate(cases):
        assert (got[i + 2].amount, got[i + 2].reported_count) == (amount, count)
    assert got[2].payee_code == "1234567"
    assert got[3].payee_code == "000012"
    assert got[2].site_code is None and got[2].site_name is None
    failures = {(r.sheet_row, r.field): r.reason for r in cleaning.amount_parse_failures(_raw(spark, rows)).collect()}
    assert failures[(2, "amount")] == "not_integer"
    assert failures[(2, "reported_count")] == "overflow"
    assert failures[(7, "amount")] == "overflow"
    assert (3, "amount") not in failures and (7, "reported_count") not in failures
