"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that store
tables or write workbooks do so under the session's shared folder (see
``feelink.session.shared_dir``), in a new folder per run, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.operators import changes, cleaning, corrections, directory, export, history, linking, messages, reports, reruns, routing, summary
from feelink.operators.paging import table_page
from feelink.operators.relations import Relation, relation_keys
from feelink.operators.relations import relation_audit as audit_relations
from feelink.operators.table_changes import AFFECTED, TableChange, apply_changes, remaining
from feelink.operators.table_changes import save_rows as save_to_table
from feelink.schemas import ddl
from feelink.session import materialize, new_run_dir, shared_dir
from feelink.sources import workbooks
from feelink.sources.tables import append_table, overwrite_table, read_table, stored_table
from feelink.streaming.facility_master import refreshed_master

DEFAULT_AS_OF = routing.DEFAULT_AS_OF
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 31, 9, 0, 0)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stable_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    """A fixed location per input folder, for tables that a rerun replaces."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "feelink", "tables", digest, table)


def _store_counts(spark: SparkSession, data_dir: str, job: str, counts: DataFrame) -> None:
    overwrite_table(counts, stable_dir(spark, data_dir, f"{job}_counts"))


def stored_counts(spark: SparkSession, data_dir: str, job: str) -> DataFrame | None:
    """One row on what the last run of a job read, wrote or changed, or None before its first run."""
    return stored_table(spark, stable_dir(spark, data_dir, f"{job}_counts"))


# ------------------------------------------------------------ cleaning


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_payments(_t(spark, data_dir, "fee_rows"))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment rows, stored as the payments table and read back."""
    stored = overwrite_table(payments(spark, data_dir), stable_dir(spark, data_dir, "payments"))
    _store_counts(spark, data_dir, "payments", stored.agg(F.count(F.lit(1)).alias("rows_written")))
    return stored


def dedupe_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_uploads(_t(spark, data_dir, "fee_rows"))


def sheet_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sheet_cutoff_report(_t(spark, data_dir, "fee_rows"))


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.amount_parse_failures(_t(spark, data_dir, "fee_rows"))


def payments_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.payments_by_category(payments(spark, data_dir))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored payments table; the result is the table read back."""
    return clean_payments(spark, data_dir)


# ------------------------------------------------------------ workbooks


def scanned_workbooks(spark: SparkSession, data_dir: str, sheet: str = cleaning.PAYMENT_SHEET) -> DataFrame:
    """Scan every workbook once and store the result, rows and rejections."""
    scanned = workbooks.scan_workbooks(_t(spark, data_dir, "workbooks"), sheet)
    return overwrite_table(scanned, os.path.join(new_run_dir(spark, "workbook_scan"), "scan"))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = scanned_workbooks(spark, data_dir)
    _store_counts(spark, data_dir, "workbook_scan", workbooks.scan_counts(scanned))
    return workbooks.workbook_rows(scanned)


# ------------------------------------------------------------ linking


def masters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "doctors"), _t(spark, data_dir, "facilities")


def plan(spark: SparkSession, data_dir: str, literal: bool = False, keep_site_match: bool = False) -> DataFrame:
    """The per-payment link plan."""
    return linking.link_plan(materialize(payments(spark, data_dir)), *masters(spark, data_dir), literal, keep_site_match)


def cases(
    spark: SparkSession, data_dir: str, keep_site_match: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The stored payments, and the stored link plan of their cases."""
    rows = materialize(payments(spark, data_dir))
    found = linking.case_plan(linking.link_cases(rows), *masters(spark, data_dir), keep_site_match=keep_site_match)
    return rows, materialize(found)


def doctor_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-payment plan up to the doctor name pass, without any facility search."""
    return linking.doctor_plan(materialize(payments(spark, data_dir)), *masters(spark, data_dir))


def linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked table."""
    return linking.link_masters(materialize(payments(spark, data_dir)), *masters(spark, data_dir))


def linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked table with a row for all payments that a summary need not tell apart."""
    return linking.link_masters(linking.payment_groups(payments(spark, data_dir)), *masters(spark, data_dir))


def store_links(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame,
    found: DataFrame,
    table: str = "linked",
    keep_site_match: bool = False,
) -> DataFrame:
    """The linked table of payments and the link plan of their cases, stored with its matches per pass and read back."""
    _store_counts(spark, data_dir, table, linking.link_counts(found))
    links = linking.linked_rows(found, *masters(spark, data_dir), keep_site_match)
    return overwrite_table(linking.of_payments(rows, links), stable_dir(spark, data_dir, table))


def link_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_links(spark, data_dir, *cases(spark, data_dir))


def link_masters_keep_site(spark: SparkSession, data_dir: str) -> DataFrame:
    found = cases(spark, data_dir, keep_site_match=True)
    return store_links(spark, data_dir, *found, "linked_keep_site", keep_site_match=True)


def correct_links(spark: SparkSession, data_dir: str, decisions: DataFrame) -> DataFrame:
    """Apply facility decisions to the stored linked table and summarise again, without a new import.

    Decisions name payments by key, or by the cells that linking looks at, see ``correct_facilities``.  The corrected linked
    table and its summary are stored, beside the number of linked rows that changed.
    """
    stored = stored_table(spark, stable_dir(spark, data_dir, "linked"))
    if stored is None:
        raise FileNotFoundError("no linked table is stored; run link_masters first")
    marked = corrections.correct_facilities(stored, decisions, _t(spark, data_dir, "facilities"))
    marked = overwrite_table(marked, stable_dir(spark, data_dir, "linked_corrected"))
    _store_counts(spark, data_dir, "linked_corrected", marked.agg(F.count_if(AFFECTED).alias("rows_updated")))
    rows = summary.payment_summary(marked.drop(AFFECTED))
    return overwrite_table(rows, stable_dir(spark, data_dir, "payment_summary_corrected"))


def master_refresh_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose facility changes once the facility master has taken in its change feed.

    The refreshed master and the payments linked to it are stored.  Only payments that a changed facility can concern are
    linked again.
    """
    doctors, facilities = masters(spark, data_dir)
    refreshed = overwrite_table(
        refreshed_master(facilities, _t(spark, data_dir, "facility_updates")), stable_dir(spark, data_dir, "facilities_refreshed")
    )
    rows, found = cases(spark, data_dir)
    marked = materialize(corrections.affected_by_master(found, facilities, refreshed))
    affected = marked.filter("affected")
    again = linking.case_plan(affected.select(*linking.LINK_CELLS, "payments"), doctors, refreshed)
    relinked = materialize(linking.linked_rows(again, doctors, refreshed))
    unaffected = linking.linked_rows(marked.filter("NOT affected"), doctors, facilities)
    overwrite_table(linking.of_payments(rows, unaffected.unionByName(relinked)), stable_dir(spark, data_dir, "linked_refreshed"))
    changed = corrections.changed_facility_codes(linking.linked_rows(affected, doctors, facilities), relinked)
    return linking.of_payments(rows, changed).select(*linking.KEY, "amount", "codes_before", "codes_after", "outcome")


def facility_search(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """The cases of the payments with what the facility name pass needs to know about them, before any search."""
    found = linking.link_cases(payments(spark, data_dir) if rows is None else rows)
    return linking.facility_pass_input(found, *masters(spark, data_dir))


def doctor_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.doctor_name_match(doctor_plan(spark, data_dir))


def facility_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.facility_name_match(plan(spark, data_dir))


def facility_name_match_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.facility_name_match(plan(spark, data_dir, literal=True))


def doctor_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.doctor_name_candidates(doctor_plan(spark, data_dir), _t(spark, data_dir, "doctors"))


def facility_substring_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.facility_substring_candidates(facility_search(spark, data_dir), _t(spark, data_dir, "facilities"))


def substring_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.substring_candidate_counts(facility_search(spark, data_dir), _t(spark, data_dir, "facilities"))


def match_diagnostics_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.match_diagnostics_doctor(doctor_plan(spark, data_dir), _t(spark, data_dir, "doctors"))


def match_diagnostics_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(payments(spark, data_dir))
    return linking.match_diagnostics_facility(rows, facility_search(spark, data_dir, rows), _t(spark, data_dir, "facilities"))


def match_diagnostics_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a literal facility search would leave unresolved, to judge the switch before it is turned on.

    All candidates of the names in the result are stored as a table, see ``stored_literal_candidates``.
    """
    rows, facilities = materialize(payments(spark, data_dir)), _t(spark, data_dir, "facilities")
    searched = facility_search(spark, data_dir, rows)
    unresolved = materialize(linking.match_diagnostics_literal(rows, searched, facilities))
    overwrite_table(
        linking.literal_candidates(unresolved, facilities), stable_dir(spark, data_dir, "literal_candidates")
    )
    return unresolved


def stored_literal_candidates(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return stored_table(spark, stable_dir(spark, data_dir, "literal_candidates"))


def quality_gate(spark: SparkSession, data_dir: str, ignore_warn: bool = True) -> DataFrame:
    found = linking.case_plan(linking.link_cases(payments(spark, data_dir)), *masters(spark, data_dir))
    return linking.quality_gate(found, ignore_warn)


def plan_reruns(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """The snapshot month and gate verdict of every requested rerun."""
    gate = quality_gate(spark, data_dir, ignore_warn=False)
    return reruns.rerun_plan(requests, *snapshots(spark, data_dir), gate)


# ------------------------------------------------------------ summaries


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary, stored and read back."""
    rows = summary.payment_summary(linked_groups(spark, data_dir))
    return overwrite_table(rows, stable_dir(spark, data_dir, "payment_summary"))


def payment_summary_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.payment_summary(linked_groups(spark, data_dir), by_code=True)


def paginate(spark: SparkSession, data_dir: str, page: int = 3, items_per_page: int = 50) -> DataFrame:
    return summary.paginate(payment_summary(spark, data_dir), page, items_per_page)


def nested_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.nested_join(_t(spark, data_dir, "doctors"), linked(spark, data_dir))


# ------------------------------------------------------------ routing


def snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "facility_positions"), _t(spark, data_dir, "position_staff")


def latest_common_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return routing.latest_common_snapshot(*snapshots(spark, data_dir), as_of)


def route_report(spark: SparkSession, data_dir: str, route: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One route's report over the data folder's payment summary."""
    positions, staff = snapshots(spark, data_dir)
    month = routing.chosen_month(positions, staff, as_of)
    return routing.route_report(payment_summary(spark, data_dir), positions, staff, month, route)


def reports_of(
    spark: SparkSession, data_dir: str, summ: DataFrame, as_of: str = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Both routes' reports of a stored summary."""
    positions, staff = snapshots(spark, data_dir)
    month = routing.chosen_month(positions, staff, as_of)
    district, rep = (routing.route_report(summ, positions, staff, month, route) for route in ("district", "rep"))
    return district, rep


def reports_for(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Both routes' reports from one stored summary."""
    return reports_of(spark, data_dir, payment_summary(spark, data_dir), as_of)


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_report(spark, data_dir, "district")


def rep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_report(spark, data_dir, "rep")


def district_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.bundles(district_report(spark, data_dir), "district")


def rep_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.bundles(rep_report(spark, data_dir), "rep")


def bundle_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    district, rep = reports_for(spark, data_dir)
    return routing.bundle_name_collisions(routing.bundle_heads(district, "district"), routing.bundle_heads(rep, "rep"))


def bundle_sheet_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every recipient bundle against the size of a worksheet before any workbook is written."""
    return export.bundle_sheet_overflow(*reports_for(spark, data_dir))


def run_folder(spark: SparkSession, run_time: dt.datetime) -> str:
    """A new run folder named by the run time, under a fresh export folder."""
    return os.path.join(new_run_dir(spark, "exports"), run_time.strftime("%Y%m%d%H%M%S"))


def grouped_workbook_sink(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write the recipient workbooks and return the stored manifest."""
    district, rep = reports_for(spark, data_dir)
    folder = run_folder(spark, run_time)
    manifest = export.grouped_workbook_sink(district, rep, folder)
    return overwrite_table(manifest, folder + "_manifest")


def export_into_template(
    spark: SparkSession, data_dir: str, template: bytes, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the recipient workbooks into copies of a template and return their rows, read back from the files."""
    folder = run_folder(spark, run_time)
    manifest = export.grouped_workbook_sink(*reports_for(spark, data_dir), folder, template=template)
    return export.exported_rows(spark, overwrite_table(manifest, folder + "_manifest"), folder, template)


def reissue_reports(spark: SparkSession, data_dir: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """List the reports that differ between two stored summaries, and write the workbooks of new and changed ones again."""
    old, new = (materialize(export.export_rows(*reports_of(spark, data_dir, summ))) for summ in (before, after))
    changed = materialize(export.changed_reports(old, new))
    folder = run_folder(spark, DEFAULT_RUN_TIME)
    overwrite_table(export.reissue_reports(changed, new, folder), folder + "_manifest")
    return changed


def summary_route_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    positions, staff = snapshots(spark, data_dir)
    month = routing.chosen_month(positions, staff, as_of)
    return routing.summary_route_flags(payment_summary(spark, data_dir), positions, staff, month)


def territory_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose representatives changed since the previous month, for reports and follow-up."""
    return routing.territory_handovers(*snapshots(spark, data_dir))


def territory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.territory_coverage(_t(spark, data_dir, "facilities"), *snapshots(spark, data_dir))


RUN_SUMMARY_COLUMNS = [
    "loaded",
    "payee_by_code",
    "site_by_code",
    "payee_by_name_matched",
    "payee_by_name_not_found",
    "payee_by_name_ambiguous",
    "site_by_name_matched",
    "site_by_name_not_found",
    "site_by_name_ambiguous",
    "summary_rows",
    "district_rows",
    "rep_rows",
    "district_bundles",
    "rep_bundles",
    "unrouted",
]


def run_metrics(
    link_plan: DataFrame, summ: DataFrame, district: DataFrame, rep: DataFrame, flags: DataFrame
) -> DataFrame:
    """One metrics row for a run, from its stage outputs."""
    parts = {
        "link": linking.link_counts(link_plan),
        "summary": summ.agg(F.count(F.lit(1)).alias("summary_rows")),
        "district": district.agg(
            F.count(F.lit(1)).alias("district_rows"),
            F.count_distinct(F.struct("area_code", "branch_name", "district_name")).alias("district_bundles"),
        ),
        "rep": rep.agg(
            F.count(F.lit(1)).alias("rep_rows"),
            F.count_distinct(F.struct("area_code", "position_code")).alias("rep_bundles"),
        ),
        "unrouted": flags.agg(F.count_if(~F.col("routed")).alias("unrouted")),
    }
    return reports.metrics_row(parts, RUN_SUMMARY_COLUMNS)


def run_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    positions, staff = snapshots(spark, data_dir)
    month = routing.chosen_month(positions, staff, as_of)
    rows, found = cases(spark, data_dir)
    links = linking.linked_rows(found, *masters(spark, data_dir))
    summ = materialize(summary.payment_summary(linking.of_payments(rows, links)))
    district = routing.route_report(summ, positions, staff, month, "district")
    rep = routing.route_report(summ, positions, staff, month, "rep")
    flags = routing.summary_route_flags(summ, positions, staff, month)
    return run_metrics(found, summ, district, rep, flags)


# ------------------------------------------------------------ masters and reports


def single_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.single_lookup(payments(spark, data_dir), _t(spark, data_dir, "doctors"))


def duplicate_master_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_master_codes(*masters(spark, data_dir))


def namesake_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.namesake_doctors(_t(spark, data_dir, "doctors"))


def lost_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lost_site_matches(plan(spark, data_dir))


def unlinked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unlinked_payments(plan(spark, data_dir))


def file_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.file_match_report(plan(spark, data_dir))


# ------------------------------------------------------------ table changes


def _facility_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "facilities"), _t(spark, data_dir, "facility_updates")


def facility_changes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.facility_changes_latest(_t(spark, data_dir, "facility_updates"))


def territory_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and district: positions with their representatives and facilities."""
    return directory.territory_directory(*(_t(spark, data_dir, name) for name in ("facilities", "facility_positions", "position_staff")))


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether keys used between the tables find one row each; the failed keys are stored."""
    lines, orders, customers = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("lineitem", "orders", "customer"))
    positions, staff = _t(spark, data_dir, "facility_positions"), _t(spark, data_dir, "position_staff")
    facilities, updates = _facility_tables(spark, data_dir)
    relations = [
        Relation(lines, orders, {"l_orderkey": "o_orderkey"}),
        Relation(orders, customers, {"o_custkey": "c_custkey"}),
        Relation(positions, staff, {name: name for name in ("yearmon", "area_code", "position_code")}, required=False),
        Relation(updates, facilities, {"account_id": "account_id"}, required=False),
    ]
    keys = materialize(relation_keys(relations))
    failed = keys.filter("failed").select("relation", "key", "using_rows", F.col("found").alias("rows_found"))
    overwrite_table(failed, stable_dir(spark, data_dir, "failed_keys"))
    return audit_relations(keys, len(relations))


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every facility, with the time it counted."""
    return history.facility_history(*_facility_tables(spark, data_dir))


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    changed = materialize(changes.update_by_key(*_facility_tables(spark, data_dir)))
    _store_counts(spark, data_dir, "update_by_key", changed.agg(F.count_if(AFFECTED).alias("rows_updated")))
    return changed.drop(AFFECTED)


def update_where(spark: SparkSession, data_dir: str, on_date: int = 20250131) -> DataFrame:
    changed = materialize(changes.update_where(_t(spark, data_dir, "facilities"), on_date))
    _store_counts(spark, data_dir, "update_where", changed.agg(F.count_if(AFFECTED).alias("rows_updated")))
    return changed.drop(AFFECTED)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = materialize(changes.delete_rows(*_facility_tables(spark, data_dir)))
    _store_counts(spark, data_dir, "delete_rows", marked.agg(F.count_if(AFFECTED).alias("rows_deleted")))
    return remaining(marked)


def save_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    changed = materialize(changes.save_rows(*_facility_tables(spark, data_dir)))
    counts = [F.count_if(F.col("change") == kind).alias(f"rows_{kind}") for kind in ("inserted", "updated")]
    _store_counts(spark, data_dir, "save_rows", changed.agg(*counts))
    return changed.drop("change")


def table_append_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append generated-key rows to a stored copy of the facility master."""
    facilities, updates = _facility_tables(spark, data_dir)
    target = os.path.join(new_run_dir(spark, "facility_master"), "facilities")
    stored = overwrite_table(facilities, target)
    added = materialize(changes.new_facilities(stored, updates))
    _store_counts(spark, data_dir, "table_append_keys", added.agg(F.count(F.lit(1)).alias("rows_written")))
    return append_table(added, target)


def change_tables(spark: SparkSession, data_dir: str, tables: list[str], listed: list[TableChange]) -> DataFrame:
    """Apply a list of changes to input tables, store every changed table, and report the rows each change affected."""
    changed, report = apply_changes({name: _t(spark, data_dir, name) for name in tables}, listed)
    for name, after in changed.items():
        overwrite_table(after, stable_dir(spark, data_dir, f"changed_{name}"))
    return report


def save_lists(
    spark: SparkSession, data_dir: str, lists: list[tuple[str, DataFrame, str, list[str], list[Column]]]
) -> DataFrame:
    """Save lists of rows to input tables and report the outcome of every row.

    Each list names its table, rows, key, columns and order.  The saved tables are stored, beside the number of rows with each
    outcome.
    """
    reports = []
    for number, (table, rows, key, columns, order) in enumerate(lists, 1):
        saved, report = save_to_table(_t(spark, data_dir, table), rows, key, columns, order)
        overwrite_table(saved, stable_dir(spark, data_dir, f"saved_{table}"))
        outcomes = [F.count_if(F.col("outcome") == kind).alias(f"rows_{kind}") for kind in ("inserted", "updated", "ignored")]
        _store_counts(spark, data_dir, f"saved_{table}", report.agg(*outcomes))
        reports.append(report.select(F.lit(number).alias("list_no"), "seq", "outcome", "key_value"))
    return reduce(DataFrame.unionByName, reports)


def browse_tables(
    spark: SparkSession, data_dir: str, requests: list[tuple[str, list[str], int | None, list[str]]], items_per_page: int = 50
) -> DataFrame:
    """The requested pages of input tables; each request names its table, order, page (None: the last) and row key."""
    pages = [
        table_page(_t(spark, data_dir, table), by, page, items_per_page, keys).withColumn("request", F.lit(number))
        for number, (table, by, page, keys) in enumerate(requests, 1)
    ]
    joined = reduce(DataFrame.unionByName, pages)
    return joined.select("request", *(name for name in joined.columns if name != "request"))


def stored_change(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """A table as the last list of changes left it."""
    return stored_table(spark, stable_dir(spark, data_dir, f"changed_{table}"))


# Declared schema that facility change rows are conformed to: the master's
# columns spelled as the target spells them, plus a column the feed lacks.
CONFORM_TARGET = ddl(
    "ACCOUNT_ID BIGINT, Code_Hi STRING, code_lo STRING, NAME STRING, name_alt STRING, name_kana STRING, "
    "deleted_ymd INT, region STRING"
)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.conform_schema(_t(spark, data_dir, "facility_updates"), CONFORM_TARGET)


# Facility changes under other names, with the action as a number.
MAPPED_TARGET = ddl(
    "facility_id BIGINT, change INT, facility_name STRING, name_kana STRING, deleted_ymd INT, changed_at TIMESTAMP, "
    "code_hi STRING, code_lo STRING"
)
MAPPED_SOURCES = {"facility_id": "ACCOUNT_ID", "change": "Action", "facility_name": "Name", "changed_at": "SENT_AT"}
CHANGE_KINDS = {"save": 1, "delete": 2}


def conform_mapped_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility change feed under a declared schema that renames, leaves out and enumerates columns."""
    return changes.conform_schema(
        _t(spark, data_dir, "facility_updates"),
        MAPPED_TARGET,
        MAPPED_SOURCES,
        ignored=("code_hi", "code_lo"),
        enums={"change": CHANGE_KINDS},
    )


def column_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors read with a date converter, a name-key converter and an
    is-active row hook."""
    from feelink.functions.text import name_key

    doctors = _t(spark, data_dir, "doctors")
    return changes.convert_columns(
        doctors,
        {
            "deleted_ymd": ("deleted_on", changes.yyyymmdd_date),
            "name": ("name_key", name_key),
        },
        row_hook=lambda df: df.withColumn("is_active", linking.is_active()),
        keep={"name": True},
    )


TABLE_SCAN_NAMES = ["doctors", "facilities", "facility_positions", "position_staff"]

# Check SQL (DuckDB): rows and active rows per master and snapshot table.
TABLE_SCAN_TYPED_SQL = """
SELECT 'doctors' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE deleted_ymd IS NULL OR deleted_ymd = 0) AS active_rows FROM doctors
UNION ALL
SELECT 'facilities', count(*), count(*) FILTER (WHERE deleted_ymd IS NULL OR deleted_ymd = 0) FROM facilities
UNION ALL
SELECT 'facility_positions', count(*), count(*) FROM facility_positions
UNION ALL
SELECT 'position_staff', count(*), count(*) FROM position_staff"""


def table_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and active rows per master and snapshot table, read through the
    declared schemas (a mismatch fails here, before any data is read)."""
    parts = []
    for name in TABLE_SCAN_NAMES:
        df = _t(spark, data_dir, name)
        active = linking.is_active() if "deleted_ymd" in df.columns else F.lit(True)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(active).alias("active_rows")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("active_rows").cast("bigint")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------ messages

# Fixed parameters for rendering every stored template, in the order they apply.
RENDER_PARAMETERS = [
    ("$start_date", "2025-01-31 09:00:00"),
    ("$import_file", "incoming/202501/a $1 b.xlsx"),
    ("$status", messages.STATUS_DONE),
    ("$message", "done \\ $0"),
    ("$end_date", "2025-01-31 09:05:00"),
    ("$send_date", "2025-01-31 09:05:01"),
]


def render_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.render_templates(_t(spark, data_dir, "message_templates"), RENDER_PARAMETERS)


def status_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-of-run mail after routing and exporting the data folder's payments."""
    from feelink.plans import disclosure

    return disclosure.disclosure_run_from_dir(spark, data_dir).status


def gate_failure_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error mail when the gate (warnings not ignored) stops the run."""
    from feelink.plans import disclosure

    return disclosure.gate_failure_from_dir(spark, data_dir)
