"""The payment summary kept current while workbooks arrive.

Every batch reads and links only its own workbooks; a payment's links depend on the masters, not on other files.  Its
partial totals are merged into the stored ones, in the buckets of the doctors that the batch names; all other doctors'
totals stay untouched.  A batch that runs again after a restart merges into what stood before it, so it counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feelink.operators import linking, summary
from feelink.session import materialize
from feelink.streaming.common import BucketedTable
from feelink.streaming.workbook_folder import batch_payments, start_workbook_folder_stream


def _stored_totals(spark: SparkSession, store_dir: str) -> BucketedTable:
    return BucketedTable(spark, os.path.join(store_dir, "totals"), summary.PARTIAL_TOTALS, "display_name")


def summarise_batch(spark: SparkSession, batch_id: int, store_dir: str, doctors: DataFrame, facilities: DataFrame) -> None:
    """Link the workbooks of one batch and merge their totals into the stored ones."""
    linked = linking.link_masters(materialize(batch_payments(spark, store_dir, batch_id)), doctors, facilities)
    _stored_totals(spark, store_dir).merge(materialize(summary.partial_totals(linked)), batch_id, summary.merged_totals)


def start_upload_summary(
    spark: SparkSession,
    upload_dir: str,
    doctors: DataFrame,
    facilities: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    **options,
) -> StreamingQuery:
    """Start watching ``upload_dir``; ``options`` are those of the workbook stream.

    Rejected workbooks are listed by ``workbook_folder.rejected_files``.
    """
    return start_workbook_folder_stream(
        spark,
        upload_dir,
        store_dir,
        checkpoint_dir,
        after_batch=lambda session, batch_id: summarise_batch(session, batch_id, store_dir, doctors, facilities),
        **options,
    )


def current_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The summary of all workbooks up to the last complete batch, from the stored totals."""
    return summary.summary_of_totals(_stored_totals(spark, store_dir).read())
