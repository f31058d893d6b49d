"""Status and error mails rendered from stored templates.

Templates hold ``$name`` placeholders.  Parameters are applied in a fixed
order, names compare without case and without word boundaries, values are
inserted literally, and later parameters see earlier replacements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import render_template

STATUS_DONE = "正常終了"
STATUS_ERROR = "エラー"


def render_templates(templates: DataFrame, params: Sequence[tuple[str, str]]) -> DataFrame:
    """Every template with its placeholders filled; NULL text stays NULL."""
    return templates.select("template_id", "kind", render_template(F.col("text"), params).alias("text"))


def run_parameters(
    start_date: str, import_file: str, status: str, message: str, end_date: str, send_date: str
) -> list[tuple[str, str]]:
    """Parameters of the end-of-run mail, in the order they are applied."""
    return [
        ("$start_date", start_date),
        ("$import_file", import_file),
        ("$status", status),
        ("$message", message),
        ("$end_date", end_date),
        ("$send_date", send_date),
    ]


def error_parameters(start_date: str, import_file: str, end_date: str, message: str) -> list[tuple[str, str]]:
    """Parameters of the gate-failure mail, in the order they are applied."""
    return [
        ("$start_date", start_date),
        ("$import_file", import_file),
        ("$status", STATUS_ERROR),
        ("$end_date", end_date),
        ("$message", message),
    ]


def status_message(
    templates: DataFrame,
    params: Sequence[tuple[str, str]],
    status: str,
    district_files: int,
    rep_files: int,
) -> DataFrame:
    """The run_subject and run_body templates, rendered."""
    chosen = templates.filter(F.col("template_id").isin("run_subject", "run_body"))
    return chosen.select(
        "template_id",
        F.lit(status).alias("status"),
        F.lit(district_files).cast("bigint").alias("district_files"),
        F.lit(rep_files).cast("bigint").alias("rep_files"),
        render_template(F.col("text"), params).alias("text"),
    )


def gate_failure_message(
    templates: DataFrame, payments: int, site_warnings: int, params: Sequence[tuple[str, str]]
) -> DataFrame:
    """The error_subject and error_body templates, rendered for a run the
    gate stopped, with the gate's payment and warning counts."""
    chosen = templates.filter(F.col("template_id").isin("error_subject", "error_body"))
    return chosen.select(
        "template_id",
        F.lit(payments).cast("bigint").alias("payments"),
        F.lit(site_warnings).cast("bigint").alias("site_warnings"),
        render_template(F.col("text"), params).alias("text"),
    )


# Check SQL (DuckDB): every stored template rendered with the fixed parameter
# list the render job uses.  Values are escaped for the regular-expression
# replacement, where a backslash is special.
RENDER_TEMPLATE_SQL = r"""
SELECT template_id, kind,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
    '(?i)\$start_date', '2025-01-31 09:00:00', 'g'),
    '(?i)\$import_file', 'incoming/202501/a $1 b.xlsx', 'g'),
    '(?i)\$status', '正常終了', 'g'),
    '(?i)\$message', 'done \\ $0', 'g'),
    '(?i)\$end_date', '2025-01-31 09:05:00', 'g'),
    '(?i)\$send_date', '2025-01-31 09:05:01', 'g') AS text
FROM message_templates"""
