"""Sheet rows arriving as a stream of files, merged into the payments table.

Rows of one workbook may arrive in several batches, late, or twice.  The
cutoff of a file depends on all of its rows, so a batch cannot be cleaned on
its own.  Each batch instead:

1. stores the raw cells that payments are made of under ``raw/batch=<id>`` (a
   replay overwrites the same folder), partitioned by a hash bucket of the file
   name and in sheet order, in which they take the least room;
2. recomputes the clean payments of every bucket it touched, from all raw
   rows stored for those buckets, with the batch cleaning operator;
3. replaces just those buckets of the payments table (dynamic partition
   overwrite).

The payments table is thus always the batch result over every row that has
arrived, and each ``(source_file, sheet_row)`` appears once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feelink.operators import cleaning
from feelink.schemas import CELL_COLUMNS, FEE_ROWS, PAYMENTS
from feelink.streaming.common import BUCKETS, FILES_OF_ANY_AGE, exists

RAW_COLUMNS = ["source_file", "sheet_name", "sheet_row", *CELL_COLUMNS]
# Stored raw rows: the sheet rows plus the folder keys they are written under.
RAW_STORE = T.StructType(
    [FEE_ROWS[name] for name in RAW_COLUMNS]
    + [T.StructField("file_bucket", T.IntegerType()), T.StructField("batch", T.LongType())]
)


def file_bucket(col: str = "source_file", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    store_dir: str,
    sheet: str = cleaning.PAYMENT_SHEET,
    start_row: int = cleaning.START_ROW,
    buckets: int = BUCKETS,
) -> None:
    """Merge one batch of raw sheet rows into the stored payments table."""
    spark = batch.sparkSession
    raw_dir = os.path.join(store_dir, "raw")
    out_dir = os.path.join(store_dir, "payments")
    keyed = batch.select(*RAW_COLUMNS, file_bucket(buckets=buckets).alias("file_bucket"))
    keyed.sortWithinPartitions("file_bucket", "source_file", "sheet_row").write.mode("overwrite").partitionBy("file_bucket").parquet(os.path.join(raw_dir, f"batch={batch_id}"))
    touched = [r["file_bucket"] for r in keyed.select("file_bucket").distinct().collect()]
    if not touched:
        return
    raw = spark.read.schema(RAW_STORE).parquet(raw_dir)
    affected = raw.filter(F.col("file_bucket").isin(touched)).drop("batch", "file_bucket")
    cleaned = cleaning.clean_payments(affected, sheet, start_row).withColumn("file_bucket", file_bucket(buckets=buckets))
    (
        cleaned.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_bucket")
        .parquet(out_dir)
    )


def start_sheet_ingest(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    sheet: str = cleaning.PAYMENT_SHEET,
    start_row: int = cleaning.START_ROW,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: Parquet files of raw sheet rows under ``source_dir``."""
    reader = spark.readStream.schema(FEE_ROWS).options(**FILES_OF_ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(df, batch_id, store_dir, sheet, start_row)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """The payments table as merged so far."""
    path = os.path.join(store_dir, "payments")
    if not exists(spark, path):
        return spark.createDataFrame([], PAYMENTS)
    return spark.read.parquet(path).drop("file_bucket").select(*[f.name for f in PAYMENTS.fields])
