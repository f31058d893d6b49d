"""The hand-built case end to end: linking, summary, gate, routing, bundles."""

from __future__ import annotations

import pytest

from feelink.operators import cleaning, linking, routing, summary
from tests import hand_fixture as hf


@pytest.fixture(scope="module")
def hand(spark):
    t = hf.tables(spark)
    payments = cleaning.clean_payments(t["fee_rows"])
    plan = linking.link_plan(payments, t["doctors"], t["facilities"])
    linked = linking.linked_rows(plan, t["doctors"], t["facilities"])
    return {**t, "payments": payments, "plan": plan, "linked": linked, "summary": summary.payment_summary(linked)}


def test_cutoff_stops_at_blank_name(hand):
    assert sorted(r.sheet_row for r in hand["payments"].collect()) == list(range(2, 11))


def test_pass_outcomes(hand):
    doc = {r.row_id + 2: (r.status, r.joined, r.contact_id) for r in linking.doctor_name_match(hand["plan"]).collect()}
    assert doc == {
        4: ("matched", 1, "C2"),
        5: ("matched", 1, "C2"),
        8: ("ambiguous", 2, None),
        9: ("not_found", 1, None),
    }
    site = {r.row_id + 2: (r.status, r.account_id) for r in linking.facility_name_match(hand["plan"]).collect()}
    assert site == {
        3: ("matched", 102),
        4: ("matched", 103),
        5: ("ambiguous", None),
        9: ("not_found", None),
    }


def test_summary_matches_expected(hand):
    got = sorted(
        (r.payee_code or "~", r.payee_name, r.site_code, r.dept, r.category or "~", r.payment_count, r.total_amount, r.site_count)
        for r in hand["summary"].collect()
    )
    want = sorted(
        [
            ("000001", "山田 太郎", "1300001", "Cardiology", "Lecture", 2, 30000, 2),
            ("000001", "山田 太郎", "1300002", "Surgery", "Lecture", 2, 30000, 2),
            ("000002", "佐藤 花子", "2700003", "Radiology", "Lecture", 1, 5000, 1),
            ("000003", "鈴木 一郎", "1300001", "Oncology", "Lecture", 2, 1000, 1),
            ("000004", "鈴木 一郎", "1300001", "Urology", "Lecture", 2, 1000, 1),
            ("~", "鈴木一郎", "1300002", None, "Lecture", 1, 300, 1),
            ("000002", "佐藤 花子", "2700003", "Radiology", "~", 1, 900, None),
        ]
    )
    assert got == want


def test_gate(hand):
    gate = linking.quality_gate(hand["plan"], ignore_warn=False).first()
    assert (gate.payments, gate.payee_warnings, gate.site_warnings, gate.passed, gate.proceed) == (9, 2, 2, False, False)
    assert linking.quality_gate(hand["plan"], ignore_warn=True).first().proceed is True


def test_routes_and_file_names(hand):
    month = routing.chosen_month(hand["facility_positions"], hand["position_staff"], hf.AS_OF)
    assert month == "201305"
    district = routing.route_report(hand["summary"], hand["facility_positions"], hand["position_staff"], month, "district")
    rep = routing.route_report(hand["summary"], hand["facility_positions"], hand["position_staff"], month, "rep")
    d = {r.file_name: [x.payee_name for x in r.rows] for r in routing.bundles(district, "district").collect()}
    r = {r.file_name: [x.payee_name for x in r.rows] for r in routing.bundles(rep, "rep").collect()}
    assert d == {"Area_One-West-D2.xlsx": ["佐藤 花子"], "Area_One-East-D1.xlsx": ["鈴木 一郎", "鈴木 一郎", "鈴木一郎"]}
    assert r == {"Area_One-East-D1-Rep_One.xlsx": ["山田 太郎"], "Area_One-East-D1-Rep_Two.xlsx": ["山田 太郎"]}
    east = [x for x in routing.bundles(district, "district").collect() if x.file_name == "Area_One-East-D1.xlsx"][0]
    assert [x.dept for x in east.rows] == ["Oncology", "Urology", None]
    assert sorted(x.report_pos for x in district.collect()) == [1, 2, 3, 4]


def test_keep_site_match_keeps_code_site(hand):
    keep = linking.link_masters(hand["payments"], hand["doctors"], hand["facilities"], keep_site_match=True)
    sites = {r.row_id + 2: r.m_site_code for r in keep.collect()}
    assert sites[5] == "1300001"
    plain = {r.row_id + 2: r.m_site_code for r in hand["linked"].collect()}
    assert plain[5] is None
