"""Row numbering must be exact at sizes where range bounds are only estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feelink.operators.changes import VALUE_COLUMNS, new_facilities
from feelink.operators.ordering import ordered_positions

ROWS = 600_000


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.set("spark.sql.exchange.reuse", before)


def _written(df, folder):
    df.write.parquet(str(folder / "t"))
    return df.sparkSession.read.parquet(str(folder / "t"))


def test_positions_are_one_to_n_in_order(spark, tmp_path, exchange_reuse):
    rows = spark.range(ROWS).select(
        F.xxhash64("id").alias("key"), F.concat(F.lit("row "), "id").alias("extra"), F.rand(1).alias("more")
    )
    numbered = _written(ordered_positions(rows, [F.col("key").asc()]), tmp_path)
    found = numbered.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.count_distinct("extra")).first()
    assert tuple(found) == (ROWS, 1, ROWS, ROWS)
    ranked = rows.sample(0.0001, 3).select("key").collect()
    for (key,) in ranked[:5]:
        assert numbered.where(F.col("key") == key).first()["pos"] == rows.where(F.col("key") <= key).count()


def test_generated_ids_continue_without_gaps(spark, tmp_path, exchange_reuse):
    # Messages made up for the test: each asks for a new facility.
    updates = spark.range(ROWS).select(
        F.col("id").alias("update_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit("save").alias("action"),
        *(
            (F.lit(0) if name == "deleted_ymd" else F.concat(F.lit(name), F.col("id"))).alias(name)
            for name in VALUE_COLUMNS
        ),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("sent_at"),
        F.current_timestamp().alias("received_at"),
    )
    facilities = spark.createDataFrame([(41,)], "account_id bigint")
    new = _written(new_facilities(facilities, updates), tmp_path)
    found = new.agg(F.count_distinct("account_id"), F.min("account_id"), F.max("account_id")).first()
    assert tuple(found) == (ROWS, 42, 41 + ROWS)
