"""Single linking and routing rules on small made-up masters and payments."""

from __future__ import annotations

from feelink.operators import cleaning, linking, routing, summary
from feelink.schemas import DOCTORS, FACILITIES, FACILITY_POSITIONS, FEE_ROWS, POSITION_STAFF

SHEET = "支払明細"


def _fee_rows(spark, cells):
    rows = [
        ("f.xlsx", SHEET, i + 2, code, name, scode, sname, "Dept", "T", "Cat", "100", "1", [], None)
        for i, (code, name, scode, sname) in enumerate(cells)
    ]
    return spark.createDataFrame(rows, FEE_ROWS)


def _link(spark, cells, doctors, facilities):
    payments = cleaning.clean_payments(_fee_rows(spark, cells))
    d = spark.createDataFrame(doctors, DOCTORS)
    f = spark.createDataFrame(facilities, FACILITIES)
    plan = linking.link_plan(payments, d, f)
    return plan, linking.linked_rows(plan, d, f), d, f


def test_blank_term_and_backslash(spark):
    doctors = [("C1", "000001", "A B", None, 0)]
    one_site = [(1, "13", "00001", "Only\\Clinic", None, None, 0), (2, "13", "00002", "Gone", None, None, 20200101)]
    plan, linked, _, _ = _link(spark, [("1", "A B", "", ""), ("1", "A B", "", "y\\C")], doctors, one_site)
    got = {r.row_id: (r.status, r.account_id) for r in linking.facility_name_match(plan).collect()}
    assert got == {0: ("matched", 1), 1: ("matched", 1)}


def test_duplicate_codes_multiply_and_make_ambiguous(spark):
    doctors = [("C1", "000001", "A", None, 0), ("C2", "000001", "A", None, None)]
    sites = [(1, "13", "00001", "North", None, None, 0), (2, "13", "00001", "North Two", None, None, 0)]
    plan, linked, _, _ = _link(spark, [("1", "A", "1300001", "North")], doctors, sites)
    assert linked.count() == 4
    summ = summary.payment_summary(linked).collect()
    assert {r.payment_count for r in summ} == {4}


def test_code_match_without_name_is_searched_again(spark):
    doctors = [("C1", "000001", "A", None, 0)]
    sites = [
        (1, "13", "00001", None, None, None, 0),  # found by code, but nameless
        (2, "13", "00002", "North Clinic", None, None, 0),
        (3, None, None, "East Clinic", None, None, 0),  # no code at all
    ]
    cells = [("1", "A", "1300001", "North"), ("1", "A", "1300001", "Nowhere"), ("1", "A", "", "East")]
    plan, linked, _, _ = _link(spark, cells, doctors, sites)
    status = {r.row_id: (r.status, r.account_id) for r in linking.facility_name_match(plan).collect()}
    assert status == {0: ("matched", 2), 1: ("not_found", None), 2: ("not_found", None)}
    sites_after = {r.row_id: r.m_site_code for r in linked.collect()}
    assert sites_after == {0: "1300002", 1: "1300001", 2: None}


def test_site_under_two_positions_repeats_the_row(spark):
    doctors = [("C1", "000001", "A", None, 0)]
    sites = [(1, "13", "00001", "North", None, None, 0)]
    _, linked, _, _ = _link(spark, [("1", "A", "1300001", "North")], doctors, sites)
    summ = summary.payment_summary(linked)
    positions = spark.createDataFrame(
        [("202412", "1300001", "A1", "P1"), ("202412", "1300001", "A1", "P2"), ("202412", "1300001", "A1", "P2")],
        FACILITY_POSITIONS,
    )
    staff = spark.createDataFrame(
        [("202412", "A1", "P1", "R1", "Area", "East", "D1"), ("202412", "A1", "P2", "R2", "Area", "East", "D1")],
        POSITION_STAFF,
    )
    report = routing.route_report(summ, positions, staff, "202412", "district")
    bundles = routing.bundles(report, "district").collect()
    assert [(b.file_name, b.row_count) for b in bundles] == [("Area-East-D1.xlsx", 2)]
