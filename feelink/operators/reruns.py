"""Planning of reruns for past months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import lenient_boolean

MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def rerun_plan(requests: DataFrame, positions: DataFrame, staff: DataFrame, gate: DataFrame) -> DataFrame:
    """For every requested month and setting: the snapshot month a rerun would use, and whether the gate lets it pass.

    ``requests`` has ``as_of`` (a ``yyyyMM`` month) and ``ignore_warn_text``, which switches warnings off only when it
    reads ``true``.  ``yearmon`` is the newest month up to ``as_of`` that both snapshots hold, NULL when there is none.
    ``gate`` is the verdict row of ``linking.quality_gate``.
    """
    months = positions.select("yearmon").distinct().join(staff.select("yearmon"), "yearmon", "left_semi")
    # One value per calendar month, and one row of verdicts.
    shared = [row.yearmon for row in months.filter(F.col("yearmon").rlike(MONTH)).collect()]
    verdict = gate.first()
    usable = F.filter(F.lit(shared).cast("array<string>"), lambda month: month <= F.col("as_of"))
    apart = F.months_between(F.to_date("as_of", "yyyyMM"), F.to_date("yearmon", "yyyyMM"))
    return requests.select(
        "as_of",
        "ignore_warn_text",
        lenient_boolean("ignore_warn_text").alias("ignore_warn"),
        F.array_max(usable).alias("yearmon"),
    ).select(
        "*",
        apart.cast("int").alias("months_back"),
        (F.lit(verdict.passed) | (F.col("ignore_warn") & F.lit(verdict.payments > 0))).alias("proceed"),
    )
