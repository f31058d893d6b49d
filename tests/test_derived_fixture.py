"""Linking, summary and routing figures on tables derived from the TPC-H data.

The views below make payments and masters out of ``orders``, ``customer``,
``supplier``, ``nation`` and ``region``; the input is made up for the test
and its expected figures were computed independently.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feelink.operators import cleaning, linking, routing, summary

VIEWS = r"""
CREATE OR REPLACE TEMP VIEW payee_master AS
SELECT 'C' || CAST(c_custkey AS STRING) AS contact_id,
       CASE WHEN c_custkey % 41 <> 40 THEN lpad(CAST(c_custkey + 1 AS STRING), 6, '0') END AS payee_code,
       'Dr ' || CAST(CASE WHEN c_custkey % 20 = 19 THEN c_custkey - 1 ELSE c_custkey END AS STRING) AS name,
       'KANA ' || CAST(c_custkey AS STRING) AS name_kana,
       CASE WHEN c_custkey % 29 = 28 THEN 20120331 WHEN c_custkey % 2 = 0 THEN 0 END AS deleted_ymd
FROM customer;
CREATE OR REPLACE TEMP VIEW site_master AS
SELECT s_suppkey + 1000 AS account_id,
       lpad(CAST(s_nationkey AS STRING), 2, '0') AS code_hi,
       CASE WHEN s_suppkey % 25 <> 8 THEN lpad(CAST(s_suppkey AS STRING), 5, '0') END AS code_lo,
       'Central Hospital ' || lpad(CAST(s_suppkey AS STRING), 5, '0') AS name,
       s_name AS name_alt,
       'KANA ' || CAST(s_suppkey AS STRING) AS name_kana,
       CASE WHEN s_suppkey % 31 = 9 THEN 20111231 WHEN s_suppkey % 2 = 0 THEN 0 END AS deleted_ymd
FROM supplier;
CREATE OR REPLACE TEMP VIEW payments_raw AS
SELECT 'payments.xlsx' AS source_file,
       o_orderkey + 2 AS sheet_row,
       CASE o_orderkey % 10 WHEN 0 THEN '' WHEN 1 THEN '0' ELSE CAST(o_custkey + 1 AS STRING) END AS payee_code,
       CASE WHEN o_orderkey = last_key - 5 THEN ''
            ELSE (CASE o_orderkey % 3 WHEN 0 THEN 'Dr　' WHEN 1 THEN 'Dr ' ELSE 'Dr' END)
                 || CAST(o_custkey AS STRING) END AS payee_name,
       CASE WHEN o_orderkey % 7 = 0 THEN ''
            ELSE lpad(CAST(s_nationkey AS STRING), 2, '0') || lpad(CAST(s_suppkey AS STRING), 5, '0') END AS site_code,
       CASE WHEN o_orderkey % 343 = 21 THEN ''
            WHEN o_orderkey % 49 = 0 THEN 'Hospital 0000'
            WHEN o_orderkey % 49 = 7 OR o_orderkey % 110 = 10 THEN 'Nowhere'
            WHEN o_orderkey % 49 = 14 THEN 'Hosp%_' || lpad(CAST(s_suppkey AS STRING), 5, '0')
            ELSE 'Hospital ' || lpad(CAST(s_suppkey AS STRING), 5, '0') END AS site_name,
       'Dept ' || o_orderstatus AS dept,
       'Title' AS title,
       CASE WHEN o_orderkey % 97 = 0 THEN '' ELSE o_orderpriority END AS category,
       CAST(CAST(floor(o_totalprice) AS BIGINT) AS STRING)
         || (CASE WHEN o_orderkey % 53 = 0 THEN '.5' ELSE '' END) AS amount,
       CASE WHEN o_orderkey % 59 = 0 THEN 'n/a' ELSE CAST(o_orderkey % 4 AS STRING) END AS reported_count
FROM orders
CROSS JOIN (SELECT count(*) AS n_sites FROM supplier) n
CROSS JOIN (SELECT max(o_orderkey) AS last_key FROM orders) k
JOIN supplier
  ON s_suppkey = (o_custkey + CASE WHEN o_custkey % 3 = 0 THEN o_orderkey % 3 ELSE 0 END) % n_sites;
CREATE OR REPLACE TEMP VIEW site_territory AS
SELECT yearmon,
       lpad(CAST(s_nationkey AS STRING), 2, '0') || lpad(CAST(s_suppkey AS STRING), 5, '0') AS site_code,
       area_code,
       'P' || CAST((s_nationkey + shift) % 25 AS STRING) AS position_code
FROM supplier
CROSS JOIN (VALUES ('201304', 1), ('201305', 0), ('201306', 2)) AS m(yearmon, shift)
CROSS JOIN (VALUES ('A1'), ('A2')) AS a(area_code)
WHERE s_suppkey % 17 <> 5 AND (area_code = 'A1' OR s_suppkey % 2 = 0);
CREATE OR REPLACE TEMP VIEW position_staff_view AS
SELECT yearmon, area_code,
       'P' || CAST(n_nationkey AS STRING) AS position_code,
       'Rep ' || n_name AS rep_name,
       'Area ' || area_code AS area_name,
       r_name AS branch_name,
       'District ' || CAST(n_nationkey % 2 AS STRING) AS district_name
FROM nation JOIN region ON n_regionkey = r_regionkey
CROSS JOIN (VALUES ('201304'), ('201305'), ('201307')) AS m(yearmon)
CROSS JOIN (VALUES ('A1'), ('A2')) AS a(area_code)
WHERE n_nationkey <> 24
"""

EXPECTED = {
    "sf0.001": dict(
        payments=1494, amount=366466020, payee_code=1127, site_code=997, payee_pass=(250, 101, 16),
        site_pass=(441, 209, 36), with_site=1249, summary=717, site_counts=(502, 202, 13),
        total=389532648, district=(601, 9), rep=(248, 11), keep_site=1255,
    ),
    "sf0.01": dict(
        payments=14994, amount=3687450347, payee_code=11287, site_code=11954, payee_pass=(2594, 981, 132),
        site_pass=(3938, 826, 350), with_site=13818, summary=7957, site_counts=(5270, 2551, 136),
        total=4600752016, district=(6984, 20), rep=(3369, 43), keep_site=13916,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_derived_figures(spark, data_root, folder):
    want = EXPECTED[folder]
    for name in ["orders", "customer", "supplier", "nation", "region"]:
        spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").createOrReplaceTempView(name)
    for statement in VIEWS.split(";"):
        spark.sql(statement)
    fee_rows = spark.table("payments_raw").select(
        "source_file", F.lit("支払明細").alias("sheet_name"), F.col("sheet_row").cast("bigint"),
        "payee_code", "payee_name", "site_code", "site_name", "dept", "title", "category", "amount", "reported_count",
    )
    doctors = spark.table("payee_master").select(
        "contact_id", "payee_code", "name", "name_kana", F.col("deleted_ymd").cast("int")
    )
    facilities = spark.table("site_master").select(
        F.col("account_id").cast("bigint"), "code_hi", "code_lo", "name", "name_alt", "name_kana",
        F.col("deleted_ymd").cast("int"),
    )
    positions, staff = spark.table("site_territory"), spark.table("position_staff_view")

    payments = cleaning.clean_payments(fee_rows)
    agg = payments.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert (agg[0], agg[1]) == (want["payments"], want["amount"])

    plan = linking.link_plan(payments, doctors, facilities)
    counts = linking.link_counts(plan).first()
    assert (counts.payee_by_code, counts.site_by_code) == (want["payee_code"], want["site_code"])
    assert (counts.payee_by_name_matched, counts.payee_by_name_not_found, counts.payee_by_name_ambiguous) == want["payee_pass"]
    assert (counts.site_by_name_matched, counts.site_by_name_not_found, counts.site_by_name_ambiguous) == want["site_pass"]

    linked = linking.linked_rows(plan, doctors, facilities)
    assert linked.filter(F.col("m_site_code").isNotNull()).count() == want["with_site"]
    keep = linking.link_masters(payments, doctors, facilities, keep_site_match=True)
    assert keep.filter(F.col("m_site_code").isNotNull()).count() == want["keep_site"]

    summ = summary.payment_summary(linked)
    s = summ.agg(
        F.count(F.lit(1)),
        F.count_if(F.col("site_count") == 1),
        F.count_if(F.col("site_count") > 1),
        F.count_if(F.col("site_count").isNull()),
        F.sum("total_amount"),
    ).first()
    assert (s[0], (s[1], s[2], s[3]), s[4]) == (want["summary"], want["site_counts"], want["total"])

    month = routing.chosen_month(positions, staff, "201307")
    assert month == "201305"
    district = routing.route_report(summ, positions, staff, month, "district")
    rep = routing.route_report(summ, positions, staff, month, "rep")
    assert (district.count(), routing.bundles(district, "district").count()) == want["district"]
    assert (rep.count(), routing.bundles(rep, "rep").count()) == want["rep"]
