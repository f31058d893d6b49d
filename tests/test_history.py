"""The facility history against the master that the change feed leads to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feelink.operators.changes import VALUE_COLUMNS
from feelink.operators.history import facility_history, master_at
from feelink.sources.tables import read_table
from feelink.streaming.facility_master import refreshed_master
from tests.duck import spark_rows


def test_master_at_any_moment_equals_the_messages_sent_until_then(spark, data_root):
    facilities, updates = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("facilities", "facility_updates"))
    history = facility_history(facilities, updates).persist()
    times = updates.agg(F.min("sent_at"), F.percentile(F.col("sent_at").cast("double"), 0.5).cast("timestamp"), F.max("sent_at"))
    low, middle, high = times.first()
    for moment in (low - dt.timedelta(days=1), low, middle, high):
        expected = refreshed_master(facilities, updates.where(F.col("sent_at") <= F.lit(moment)))
        assert spark_rows(master_at(history, moment).select(VALUE_COLUMNS)) == spark_rows(expected.select(VALUE_COLUMNS))
    added = history.join(facilities, "account_id", "left_anti")
    assert added.count() == added.select("account_id").distinct().count() > 0
    assert added.join(updates, "account_id", "left_semi").count() == 0
    history.unpersist()


def test_history_of_one_facility(spark):
    """A save at the moment of the next one leaves no version, and nothing follows a delete."""
    day = [dt.datetime(2025, 1, number) for number in range(1, 6)]
    values = "code_hi string, code_lo string, name string, name_alt string, name_kana string, deleted_ymd int"
    rest = (None, None, None)
    facilities = spark.createDataFrame([(7, "1", "2", "old", *rest)], f"account_id long, {values}")
    sent = [(3, "SAVE", day[1], "b"), (2, "save", day[1], "a"), (2, "save", day[1], "a"), (5, "Delete", day[3], None), (6, "save", day[4], "late")]
    updates = spark.createDataFrame(
        [(number, 7, action, at, None, None, name, *rest) for number, action, at, name in sent],
        f"update_id long, account_id long, action string, sent_at timestamp, {values}",
    )
    found = facility_history(facilities, updates).orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [(row.started_by, row.valid_from, row.valid_to, row["name"]) for row in found] == [
        (None, None, day[1], "old"),
        (3, day[1], day[3], "b"),
    ]
    assert facility_history(facilities.limit(0), updates.limit(0)).count() == 0
