"""What the facility master said at any time, from the master and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelink.operators.changes import VALUE_COLUMNS, distinct_messages, message_order, names_facility
from feelink.operators.ordering import ordered_positions
from feelink.session import materialize


def _applied(facilities: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages that change a facility of the master: all up to its first delete."""
    named = messages.filter(names_facility()).join(facilities.select("account_id"), "account_id", "left_semi")
    deleted = named.filter("action = 'delete'").groupBy("account_id").agg(F.min(message_order()).alias("deleted"))
    return (
        named.filter(F.col("action").isin("save", "delete"))
        .join(deleted, "account_id", "left")
        .filter(F.col("deleted").isNull() | (message_order() <= F.col("deleted")))
        .drop("deleted")
    )


def _added(facilities: DataFrame, messages: DataFrame) -> DataFrame:
    """Saves without an id, under ids that neither the master nor any message holds."""
    ids = facilities.select("account_id").unionByName(messages.select("account_id"))
    top = ids.agg(F.max("account_id")).first()[0] or 0
    lowest = messages.agg(F.min("update_id")).first()[0] or 0
    return messages.filter((F.col("action") == "save") & ~names_facility()).withColumn(
        "account_id", F.lit(max(top, 0) + 1 - lowest) + F.col("update_id")
    )


def facility_history(facilities: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of a facility, with the time from which it counted and the time at which it ended.

    The row of the master counts from the beginning (``valid_from`` NULL).  Each save starts a version and ends the one
    before it; a delete ends the last one.  Versions replaced at the moment they start are left out.

    Versions are numbered over all facilities and joined with the number after theirs, so a facility with a large
    share of all messages is spread over many tasks.
    """
    messages = materialize(distinct_messages(updates))
    columns = ["account_id", "update_id", "sent_at", "action", *VALUE_COLUMNS]
    events = (
        facilities.withColumns(
            {"update_id": F.lit(None).cast("bigint"), "sent_at": F.lit(None).cast("timestamp"), "action": F.lit("save")}
        )
        .select(columns)
        .unionByName(_applied(facilities, messages).select(columns))
        .unionByName(_added(facilities, messages).select(columns))
    )
    order = [F.col(c).asc_nulls_first() for c in ("account_id", "sent_at", "update_id")]
    numbered = materialize(ordered_positions(events, order, "number"))
    following = numbered.select("account_id", (F.col("number") - 1).alias("number"), F.col("sent_at").alias("valid_to"))
    return (
        numbered.filter("action = 'save'")
        .join(following, ["account_id", "number"], "left")
        .filter("valid_to IS NULL OR sent_at IS NULL OR valid_to > sent_at")
        .select("account_id", F.col("update_id").alias("started_by"), F.col("sent_at").alias("valid_from"), "valid_to", *VALUE_COLUMNS)
    )


def master_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The facility master as it stood at a moment, after all messages sent until then."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.filter(started & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(
        "account_id", *VALUE_COLUMNS
    )


# Check SQL (DuckDB): every message in send order, with a running count of the deletes before it.
FACILITY_HISTORY_SQL = """
WITH msgs AS (
  SELECT DISTINCT update_id, account_id, lower(action) AS action, code_hi, code_lo, name, name_alt, name_kana, deleted_ymd, sent_at
  FROM facility_updates
), events AS (
  SELECT account_id, NULL AS update_id, NULL AS sent_at, 'save' AS action, code_hi, code_lo, name, name_alt, name_kana, deleted_ymd
  FROM facilities
  UNION ALL
  SELECT account_id, update_id, sent_at, action, code_hi, code_lo, name, name_alt, name_kana, deleted_ymd
  FROM msgs WHERE account_id <> 0 AND account_id IN (SELECT account_id FROM facilities)
  UNION ALL
  SELECT greatest((SELECT max(account_id) FROM facilities), (SELECT max(account_id) FROM msgs)) + 1
         + update_id - (SELECT min(update_id) FROM msgs),
         update_id, sent_at, action, code_hi, code_lo, name, name_alt, name_kana, deleted_ymd
  FROM msgs WHERE coalesce(account_id, 0) = 0 AND action = 'save'
), counted AS (
  SELECT *, coalesce(sum((action = 'delete')::INT) OVER (before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS deletes,
         lead(sent_at) OVER before AS valid_to
  FROM events WINDOW before AS (PARTITION BY account_id ORDER BY sent_at NULLS FIRST, update_id NULLS FIRST)
)
SELECT account_id, update_id AS started_by, sent_at AS valid_from, valid_to, code_hi, code_lo, name, name_alt, name_kana, deleted_ymd
FROM counted WHERE action = 'save' AND deletes = 0 AND (valid_to IS NULL OR sent_at IS NULL OR valid_to > sent_at)"""
