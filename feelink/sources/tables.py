"""Reading tables through declared schemas, and writing stored tables.

Inputs are Parquet tables named ``<name>.parquet`` inside a data folder.  A
declared schema is checked before any data is read, so a missing column or a
changed type fails the job at once instead of giving wrong results later.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feelink.schemas import INPUT_TABLES


VERSION_PREFIX = "v-"


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, failing when one is missing or retyped.

    Names match without case, as stored tables may spell them differently.
    Timestamps with and without a zone count as the same declared type.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    columns = []
    for field in declared.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        same = found.dataType == field.dataType or (
            isinstance(found.dataType, (T.TimestampType, T.TimestampNTZType))
            and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))
        )
        if not same:
            problems.append(f"{field.name} is {found.dataType.simpleString()}, declared {field.dataType.simpleString()}")
            continue
        columns.append(F.col(found.name).cast(field.dataType).alias(field.name))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(columns)


def read_table(spark: SparkSession, data_dir: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = declared if declared is not None else INPUT_TABLES.get(name)
    return check_schema(df, schema, name) if schema is not None else df


def _current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a stored table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    complete = [
        name
        for name in names
        if name.startswith(VERSION_PREFIX) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    ]
    return f"{path}/{max(complete)}" if complete else None


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Each write makes a new version in a folder of its own, which counts from the moment it is complete.  A failed write
    leaves the table as it was, and results read from an earlier version stay readable.
    """
    version = f"{path}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    reader = df.sparkSession.read
    return reader.parquet(version) if partition_by else reader.schema(df.schema).parquet(version)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table last stored at ``path``, or None when there is none."""
    version = _current_version(spark, path)
    return spark.read.parquet(version) if version else None


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add rows to the table stored at ``path`` and return the whole table."""
    version = _current_version(df.sparkSession, path)
    if version is None:
        return overwrite_table(df, path)
    df.write.mode("append").parquet(version)
    return df.sparkSession.read.parquet(version)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    declared: T.StructType,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table through JDBC, split into parallel range reads.

    With ``partition_column`` and bounds, each of ``num_partitions`` tasks
    reads one range of the column; without them the table arrives in one
    task.  The declared schema is checked as for Parquet tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return check_schema(reader.load(), declared, table)


def overwrite_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table's rows, keeping its definition (truncate, then insert)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
