"""The disclosure job end to end, in two restartable stages.

1. **Import and link**: sheet rows -> clean payments (stored) -> link plan and
   linked table (stored) -> gate verdict.
2. **Summarise, route and export**: linked table -> summary (stored) ->
   month -> district and rep reports (stored) -> one workbook per recipient
   -> manifest, metrics and status message (stored).

Every stage boundary is a Parquet table in the run's folder under the shared
folder, which cuts the lineage: a lost executor recomputes from the last
stored table, not from the raw sheets.  ``disclosure_restart`` begins at
stage 2 from a linked table stored by an earlier stage 1.  Only scalars (the
gate verdict, the month, counts) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.operators import cleaning, export, linking, messages, routing, summary
from feelink.plans import jobs
from feelink.schemas import ddl
from feelink.session import new_run_dir
from feelink.sources.tables import overwrite_table, read_table, stored_table
from feelink.sources.workbooks import MANIFEST_SCHEMA

VERDICT_SCHEMA = ddl(
    "loaded BIGINT, linked_rows BIGINT, payee_warnings BIGINT, site_warnings BIGINT, passed BOOLEAN, proceed BOOLEAN"
)
EXPORT_SCHEMA = ddl("yearmon STRING, district_rows BIGINT, rep_rows BIGINT, district_files BIGINT, rep_files BIGINT")


def _stamp(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


@dataclass
class Imported:
    verdict: dict
    payments: DataFrame
    plan: DataFrame
    linked: DataFrame

    def verdict_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(self.verdict[f.name] for f in VERDICT_SCHEMA.fields)], VERDICT_SCHEMA)


def import_and_link(
    spark: SparkSession,
    fee_rows: DataFrame,
    doctors: DataFrame,
    facilities: DataFrame,
    store_dir: str,
    sheet: str = cleaning.PAYMENT_SHEET,
    ignore_warn: bool = True,
) -> Imported:
    """Stage 1: store clean payments and the linked table, judge the gate."""
    stored_payments = overwrite_table(cleaning.clean_payments(fee_rows, sheet), os.path.join(store_dir, "payments"))
    plan = overwrite_table(
        linking.case_plan(linking.link_cases(stored_payments), doctors, facilities), os.path.join(store_dir, "link_plan")
    )
    links = linking.linked_rows(plan, doctors, facilities)
    linked = overwrite_table(linking.of_payments(stored_payments, links), os.path.join(store_dir, "linked"))
    gate = linking.quality_gate(plan, ignore_warn).first()
    verdict = {
        "loaded": gate["payments"],
        "linked_rows": linked.count(),
        "payee_warnings": gate["payee_warnings"],
        "site_warnings": gate["site_warnings"],
        "passed": gate["passed"],
        "proceed": gate["proceed"],
    }
    return Imported(verdict, stored_payments, plan, linked)


@dataclass
class Exported:
    month: str
    district: DataFrame
    rep: DataFrame
    manifest: DataFrame
    counts: dict

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(self.counts[f.name] for f in EXPORT_SCHEMA.fields)], EXPORT_SCHEMA)


def route_and_export(
    summary_rows: DataFrame,
    positions: DataFrame,
    staff: DataFrame,
    run_dir: str,
    as_of: str = routing.DEFAULT_AS_OF,
    sheet: str = "Sheet1",
    template: bytes | None = None,
) -> Exported:
    """Stage 2b: choose the month, route, write the workbooks.

    Fails with ``NoSharedMonth`` before writing anything when the snapshots
    share no month up to ``as_of``.
    """
    month = routing.chosen_month(positions, staff, as_of)
    district = overwrite_table(
        routing.route_report(summary_rows, positions, staff, month, "district"), run_dir + "_district_report"
    )
    rep = overwrite_table(routing.route_report(summary_rows, positions, staff, month, "rep"), run_dir + "_rep_report")
    manifest = overwrite_table(export.grouped_workbook_sink(district, rep, run_dir, sheet, template), run_dir + "_manifest")
    files = {r["route"]: r["n"] for r in manifest.groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {
        "yearmon": month,
        "district_rows": district.count(),
        "rep_rows": rep.count(),
        "district_files": files.get("district", 0),
        "rep_files": files.get("rep", 0),
    }
    return Exported(month, district, rep, manifest, counts)


@dataclass
class RunResult:
    manifest: DataFrame
    status: DataFrame | None
    gate_failure: DataFrame | None
    metrics: DataFrame | None
    run_dir: str


def _summarise_and_export(
    spark: SparkSession,
    linked: DataFrame,
    plan: DataFrame | None,
    positions: DataFrame,
    staff: DataFrame,
    templates: DataFrame,
    work_dir: str,
    as_of: str,
    run_time: dt.datetime,
    input_path: str,
    sheet: str,
    template: bytes | None,
    store_dir: str,
) -> RunResult:
    summ = overwrite_table(summary.payment_summary(linked), os.path.join(store_dir, "summary"))
    run_dir = os.path.join(work_dir, "reports", run_time.strftime("%Y%m%d%H%M%S"))
    try:
        exported = route_and_export(summ, positions, staff, run_dir, as_of, sheet, template)
        status, note = messages.STATUS_DONE, None
    except Exception as exc:  # the status mail goes out whatever failed; the error is raised after it
        exported, status, note = None, messages.STATUS_ERROR, exc
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    district_files = exported.counts["district_files"] if exported else 0
    rep_files = exported.counts["rep_files"] if exported else 0
    text = (
        f"Reports written to {run_dir}: {district_files} district files, {rep_files} rep files."
        if exported
        else f"No reports written: {note}"
    )
    params = messages.run_parameters(_stamp(run_time), input_path, status, text, _stamp(end), _stamp(end))
    status_rows = overwrite_table(
        messages.status_message(templates, params, status, district_files, rep_files),
        os.path.join(work_dir, "status_message"),
    )
    if exported is None:
        raise note
    metrics = None
    if plan is not None:
        flags = routing.summary_route_flags(summ, positions, staff, exported.month)
        metrics = overwrite_table(
            jobs.run_metrics(plan, summ, exported.district, exported.rep, flags), os.path.join(work_dir, "metrics")
        )
    return RunResult(exported.manifest, status_rows, None, metrics, run_dir)


def _gate_failure(
    templates: DataFrame, imported: Imported, work_dir: str, run_time: dt.datetime, input_path: str
) -> DataFrame:
    """The stored error mail of a run that the gate stopped."""
    end = _stamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    note = f"The sheet has {imported.verdict['site_warnings']} unresolved facility rows."
    params = messages.error_parameters(_stamp(run_time), input_path, end, note)
    rows = messages.gate_failure_message(templates, imported.verdict["loaded"], imported.verdict["site_warnings"], params)
    return overwrite_table(rows, os.path.join(work_dir, "gate_failure_message"))


def disclosure_run(
    spark: SparkSession,
    fee_rows: DataFrame,
    doctors: DataFrame,
    facilities: DataFrame,
    positions: DataFrame,
    staff: DataFrame,
    templates: DataFrame,
    work_dir: str,
    run_time: dt.datetime,
    input_path: str,
    sheet: str = cleaning.PAYMENT_SHEET,
    as_of: str = routing.DEFAULT_AS_OF,
    ignore_warn: bool = True,
    template: bytes | None = None,
    report_sheet: str = "Sheet1",
) -> RunResult:
    """The whole job.  When the gate stops the run nothing after it is
    written, the error mail is rendered, and the manifest is empty."""
    imported = import_and_link(spark, fee_rows, doctors, facilities, work_dir, sheet, ignore_warn)
    if not imported.verdict["proceed"]:
        failure = _gate_failure(templates, imported, work_dir, run_time, input_path)
        empty = spark.createDataFrame([], MANIFEST_SCHEMA)
        return RunResult(empty, None, failure, None, work_dir)
    return _summarise_and_export(
        spark, imported.linked, imported.plan, positions, staff, templates, work_dir, as_of, run_time, input_path,
        report_sheet, template, work_dir,
    )


class MissingStoredTable(FileNotFoundError):
    """A restart found no linked table stored by an earlier import."""


def disclosure_restart(
    spark: SparkSession,
    store_dir: str,
    positions: DataFrame,
    staff: DataFrame,
    templates: DataFrame,
    work_dir: str,
    run_time: dt.datetime,
    input_path: str,
    as_of: str = routing.DEFAULT_AS_OF,
    sheet: str = "Sheet1",
    template: bytes | None = None,
) -> RunResult:
    """Stage 2 alone, from the linked table an earlier import stored in
    ``store_dir``; sheets and masters are not read and the gate is skipped.  The
    summary stored there is replaced; everything else goes to ``work_dir``."""
    linked = stored_table(spark, os.path.join(store_dir, "linked"))
    if linked is None:
        raise MissingStoredTable(f"no stored linked table in {store_dir}")
    plan = stored_table(spark, os.path.join(store_dir, "link_plan"))
    return _summarise_and_export(
        spark, linked, plan, positions, staff, templates, work_dir, as_of, run_time, input_path, sheet, template, store_dir
    )


# ------------------------------------------------------------ over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["fee_rows", "doctors", "facilities", "facility_positions", "position_staff", "message_templates"]
    return {n: read_table(spark, data_dir, n) for n in names}


def disclosure_run_from_dir(
    spark: SparkSession,
    data_dir: str,
    ignore_warn: bool = True,
    run_time: dt.datetime = jobs.DEFAULT_RUN_TIME,
) -> RunResult:
    t = _inputs(spark, data_dir)
    return disclosure_run(
        spark,
        t["fee_rows"],
        t["doctors"],
        t["facilities"],
        t["facility_positions"],
        t["position_staff"],
        t["message_templates"],
        new_run_dir(spark, "disclosure"),
        run_time,
        os.path.join(data_dir, "fee_rows.parquet"),
        ignore_warn=ignore_warn,
    )


def disclosure_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over a data folder; returns the workbook manifest."""
    return disclosure_run_from_dir(spark, data_dir).manifest


def import_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the import of a data folder keeps its tables, for later restarts."""
    return jobs.stable_dir(spark, data_dir, "import")


def import_and_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 over a data folder; returns the verdict row.  Each run replaces the tables of the one before."""
    t = _inputs(spark, data_dir)
    imported = import_and_link(spark, t["fee_rows"], t["doctors"], t["facilities"], import_dir(spark, data_dir))
    return imported.verdict_frame(spark)


def route_and_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2b over a data folder's payment summary; returns the counts row."""
    positions, staff = jobs.snapshots(spark, data_dir)
    run_dir = os.path.join(new_run_dir(spark, "exports"), jobs.DEFAULT_RUN_TIME.strftime("%Y%m%d%H%M%S"))
    exported = route_and_export(jobs.payment_summary(spark, data_dir), positions, staff, run_dir)
    return exported.counts_frame(spark)


def gate_failure_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error mail of an import whose warnings are not ignored; no rows when the gate lets it pass.

    Only the import and the gate run, so no report is ever written.
    """
    t, work_dir = _inputs(spark, data_dir), new_run_dir(spark, "gate")
    imported = import_and_link(spark, t["fee_rows"], t["doctors"], t["facilities"], work_dir, ignore_warn=False)
    if imported.verdict["proceed"]:
        return spark.createDataFrame([], "template_id STRING, payments BIGINT, site_warnings BIGINT, text STRING")
    templates = read_table(spark, data_dir, "message_templates")
    return _gate_failure(templates, imported, work_dir, jobs.DEFAULT_RUN_TIME, os.path.join(data_dir, "fee_rows.parquet"))
