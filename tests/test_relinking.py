"""Payments linked again after the facility master has changed."""

from __future__ import annotations

import pytest

from feelink.operators import linking
from feelink.plans import jobs
from feelink.sources.tables import read_table, stored_table
from feelink.streaming.facility_master import refreshed_master
from tests.duck import duck, spark_rows


def _codes(con) -> dict:
    sql = f"SELECT source_file, row_id, any_value(amount), list(DISTINCT m_site_code) FROM ({linking.LINKED_SQL}) GROUP BY source_file, row_id"
    return {row[:3]: sorted(code for code in row[3] if code is not None) for row in con.sql(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_facilities_equal_two_linkings(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    master = refreshed_master(read_table(spark, data_dir, "facilities"), read_table(spark, data_dir, "facility_updates"))
    master.write.parquet(f"{tmp_path}/facilities")
    con = duck(data_dir)
    before = _codes(con)
    con.execute(f"CREATE OR REPLACE VIEW facilities AS SELECT * FROM read_parquet('{tmp_path}/facilities/*.parquet')")
    after = _codes(con)
    expected = {key: (codes, after[key]) for key, codes in before.items() if codes != after[key]}
    found = jobs.master_refresh_relink(spark, data_dir).collect()
    assert {(r.source_file, r.row_id, r.amount): (r.codes_before, r.codes_after) for r in found} == expected
    assert len(found) == len(expected) > 0
    relinked = stored_table(spark, jobs.stable_dir(spark, data_dir, "linked_refreshed"))
    doctors = read_table(spark, data_dir, "doctors")
    assert spark_rows(relinked) == spark_rows(linking.link_masters(jobs.payments(spark, data_dir), doctors, master))
    for row in found:
        kind = "gained" if not row.codes_before else "lost" if not row.codes_after else "changed"
        assert row.outcome == kind
