"""Physical plans: no Python in the relational jobs, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from feelink.operators import cleaning, linking, routing, summary
from feelink.operators.substring import candidate_pairs
from feelink.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return {n: read_table(spark, small_dir, n) for n in ["fee_rows", "doctors", "facilities", "facility_positions", "position_staff"]}


def test_sheet_scan_pushes_filters_and_prunes_columns(spark, inputs):
    rows = inputs["fee_rows"].filter("sheet_name = '支払明細' AND sheet_row >= 2").select("source_file", "sheet_row", "payee_name")
    text = _plan_text(rows)
    assert "PushedFilters: [IsNotNull(sheet_name), IsNotNull(sheet_row), EqualTo(sheet_name,支払明細)" in text or (
        "EqualTo(sheet_name" in text and "GreaterThanOrEqual(sheet_row,2)" in text
    )
    assert "extra_cells" not in text.split("ReadSchema")[-1]


def test_relational_jobs_run_without_python(spark, inputs):
    payments = cleaning.clean_payments(inputs["fee_rows"])
    plan = linking.link_plan(payments, inputs["doctors"], inputs["facilities"])
    linked = linking.linked_rows(plan, inputs["doctors"], inputs["facilities"])
    summ = summary.payment_summary(linked)
    report = routing.route_report(summ, inputs["facility_positions"], inputs["position_staff"], "202411", "district")
    for df in (payments, plan, linked, summ, report, routing.bundles(report, "district")):
        text = _plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text
        assert "CartesianProduct" not in text


def test_substring_search_needs_no_nested_loop(spark):
    terms = spark.createDataFrame([("a",), ("%",), ("a_b",), ("North",)], "term STRING")
    names = spark.createDataFrame([(1, "North Clinic"), (2, None)], "account_id BIGINT, name STRING")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan_text(candidate_pairs(terms, names))
        assert "CartesianProduct" not in text and "NestedLoop" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
