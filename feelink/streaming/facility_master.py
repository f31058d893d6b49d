"""The facility master kept current from its change feed, read as a stream.

Messages may be resent (same ``update_id``) and arrive out of send order.
The master must end as if every distinct message had been applied in
``(sent_at, update_id)`` order.  Per facility id that order only matters in a
way that commutes:

* a delete removes the row for good (a later save names an absent id);
* otherwise the latest save by ``(sent_at, update_id)`` gives the values;
* a save without an id inserts a row whose new id is derived from its
  ``update_id``, so a replayed or late message always gets the same id.

So each facility's state is a mergeable summary: the newest save seen with
its version, and a deletion flag.  The master is stored in buckets by facility
id.  Every batch merges its messages into the buckets they touch and leaves the
others as they are; a replay of a batch writes the same buckets from the same
inputs, and nothing is applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feelink.operators.changes import VALUE_COLUMNS
from feelink.schemas import FACILITIES, FACILITY_COLUMNS, FACILITY_UPDATES
from feelink.streaming.common import FILES_OF_ANY_AGE, BucketedTable, exists, record_applied

# Version of rows loaded from the base master: older than any message.
BASE_SENT_AT = "0001-01-01 00:00:00"
BASE_UPDATE_ID = -1
# The batch number under which the base master is stored.
BASE_BATCH = 0

STATE = T.StructType(
    FACILITIES.fields
    + [
        T.StructField("v_sent_at", T.TimestampType()),
        T.StructField("v_update_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def _state_of_base(base: DataFrame) -> DataFrame:
    return base.select(
        *FACILITY_COLUMNS,
        F.lit(BASE_SENT_AT).cast("timestamp").alias("v_sent_at"),
        F.lit(BASE_UPDATE_ID).cast("bigint").alias("v_update_id"),
        F.lit(False).alias("deleted"),
    )


def _messages_as_state(messages: DataFrame, first_new_id: int) -> DataFrame:
    """Each distinct message as a one-row state change."""
    distinct = messages.dropDuplicates(["update_id"]).withColumn("action", F.lower("action"))
    named = F.col("account_id").isNotNull() & (F.col("account_id") != 0)
    new_id = F.when(
        F.col("update_id") >= 0, F.lit(first_new_id) + F.col("update_id")
    ).otherwise(F.raise_error(F.lit("message ids must not be negative")))
    saves = distinct.filter(F.col("action") == "save").select(
        F.when(named, F.col("account_id")).otherwise(new_id).cast("bigint").alias("account_id"),
        *VALUE_COLUMNS,
        F.col("sent_at").alias("v_sent_at"),
        F.col("update_id").alias("v_update_id"),
        F.lit(False).alias("deleted"),
        (~named).alias("inserted"),
    )
    deletes = distinct.filter((F.col("action") == "delete") & named).select(
        "account_id",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(VALUE_COLUMNS, ["string"] * 5 + ["int"])],
        F.lit(None).cast("timestamp").alias("v_sent_at"),
        F.lit(None).cast("bigint").alias("v_update_id"),
        F.lit(True).alias("deleted"),
        F.lit(False).alias("inserted"),
    )
    return saves.unionByName(deletes)


def merge_state(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge message state changes into the master state.

    Ids neither in the current state nor inserted by a message are unknown
    and change nothing.
    """
    known = current.select("account_id").withColumn("known", F.lit(True))
    relevant = changes.join(known, "account_id", "left").filter(F.col("known") | F.col("inserted")).drop("known", "inserted")
    merged = current.unionByName(relevant).groupBy("account_id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "v_sent_at", "v_update_id"), F.struct("v_sent_at", "v_update_id")).alias("s"),
        F.bool_or("deleted").alias("deleted"),
    )
    return merged.select("account_id", *[F.col("s." + c).alias(c) for c in VALUE_COLUMNS + ["v_sent_at", "v_update_id"]], "deleted")


def first_new_id(base: DataFrame) -> int:
    """The id after the greatest one of the base master; 1 for an empty master."""
    return (base.agg(F.max("account_id")).first()[0] or 0) + 1


def refreshed_master(base: DataFrame, messages: DataFrame) -> DataFrame:
    """The master that the stream ends with after these messages, worked out in one step."""
    state = merge_state(_state_of_base(base), _messages_as_state(messages, first_new_id(base)))
    return state.filter(~F.col("deleted")).select(*FACILITY_COLUMNS)


def _stored_state(spark: SparkSession, store_dir: str) -> BucketedTable:
    return BucketedTable(spark, os.path.join(store_dir, "master"), STATE, "account_id")


def apply_batch(batch: DataFrame, batch_id: int, store_dir: str, base: DataFrame) -> None:
    """Merge one batch of messages into the buckets of the master that they touch."""
    table = _stored_state(batch.sparkSession, store_dir)
    if batch_id == BASE_BATCH:
        # Merged versions are numbered from 1, so that a replayed first batch finds the base as it was.
        table.merge(_state_of_base(base), BASE_BATCH, lambda _, rows: rows)
    table.merge(_messages_as_state(batch, first_new_id(base)), batch_id + 1, merge_state)
    record_applied(batch.select(F.col("update_id").alias("item")), batch_id, store_dir)


def start_facility_master_stream(
    spark: SparkSession,
    source_dir: str,
    base: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files of change messages in ``source_dir``.

    ``common.applied_items`` tells which batch applied each message.
    """
    stream = spark.readStream.schema(FACILITY_UPDATES).options(**FILES_OF_ANY_AGE).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store_dir, base)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_master(spark: SparkSession, store_dir: str, base: DataFrame) -> DataFrame:
    """The facility master after every batch so far; the base master before the first one."""
    if not exists(spark, os.path.join(store_dir, "master")):
        return base.select(*FACILITY_COLUMNS)
    return _stored_state(spark, store_dir).read().filter(~F.col("deleted")).select(*FACILITY_COLUMNS)
