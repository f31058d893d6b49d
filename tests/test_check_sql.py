"""Every query with check SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from feelink.operators import cleaning, linking
from feelink.plans import jobs
from tests.duck import assert_same, duck


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duck(f"{data_root}/{folder}") for folder in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_code_lookup_matches_first_linking_step(spark, data_root, connections, folder):
    d = f"{data_root}/{folder}"
    doctors, facilities = jobs.masters(spark, d)
    rows = linking.code_linked_rows(jobs.payments(spark, d), doctors, facilities)
    sql = "WITH" + cleaning.CLEAN_PAYMENTS_CTES + linking.LINKED_CTES + "\nSELECT * FROM step1"
    assert_same(rows, connections[folder], sql)
