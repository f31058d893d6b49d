"""Counts that table jobs store beside their results."""

from __future__ import annotations

import pytest

from feelink.operators import changes
from feelink.plans import jobs
from feelink.sources.tables import read_table, stored_table


@pytest.mark.parametrize("job, column", [(jobs.table_overwrite, "rows_written"), (jobs.link_masters, "loaded")])
def test_payment_tables(spark, odd_dir, job, column):
    rows = job(spark, odd_dir)
    counts = jobs.stored_counts(spark, odd_dir, "payments" if job is jobs.table_overwrite else "linked").first()
    assert counts[column] == rows.select("source_file", "row_id").distinct().count() > 0


def test_facility_changes(spark, odd_dir):
    facilities, updates = (read_table(spark, odd_dir, name) for name in ("facilities", "facility_updates"))
    before = facilities.count()
    saved = changes.latest_saves(updates).join(facilities, "account_id", "left_semi").count()
    jobs.update_by_key(spark, odd_dir)
    assert jobs.stored_counts(spark, odd_dir, "update_by_key").first().rows_updated == saved > 0
    kept = jobs.delete_rows(spark, odd_dir).count()
    assert jobs.stored_counts(spark, odd_dir, "delete_rows").first().rows_deleted == before - kept > 0
    total = jobs.save_rows(spark, odd_dir).count()
    counts = jobs.stored_counts(spark, odd_dir, "save_rows").first()
    assert (counts.rows_inserted, counts.rows_updated) == (total - before, saved)
    assert jobs.table_append_keys(spark, odd_dir).count() == total
    assert jobs.stored_counts(spark, odd_dir, "table_append_keys").first().rows_written == total - before
    jobs.update_where(spark, odd_dir)
    nameless = facilities.filter("name IS NULL AND coalesce(deleted_ymd, 0) = 0").count()
    assert jobs.stored_counts(spark, odd_dir, "update_where").first().rows_updated == nameless


def test_workbook_scan(spark, odd_dir):
    rows = jobs.workbook_scan(spark, odd_dir)
    assert jobs.stored_counts(spark, odd_dir, "workbook_scan").first().rows_read == rows.count()


def test_failed_keys_are_stored(spark, data_root):
    folder = f"{data_root}/odd"
    audit = {row.relation: row for row in jobs.relation_audit(spark, folder).collect()}
    failed = stored_table(spark, jobs.stable_dir(spark, folder, "failed_keys")).toPandas()
    assert len(audit) == 4 and not failed.empty
    rows = failed.groupby("relation").using_rows.sum()
    assert {number: row.failed_rows for number, row in audit.items()} == {number: rows.get(number, 0) for number in audit}
    assert set(failed.columns) == {"relation", "key", "using_rows", "rows_found"}
