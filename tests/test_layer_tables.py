"""Written layer tables as the catalog sees them, and odd payload values."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from platewise.config import new_run_dir
from platewise.entrypoints import layers
from platewise.functions.parsing import parse_order_payload, parse_order_time
from platewise.plans.analytics import payment_mix_by_day
from platewise.sources.sinks import Lakehouse


def test_partitioned_table_has_its_rows_under_its_name(spark):
    root = new_run_dir(spark, "test-lake")
    lake = Lakehouse(spark, root, prefix=f"p_{uuid.uuid4().hex[:6]}_")
    days = spark.range(6).select("id", F.date_add(F.lit("2024-01-01"), (F.col("id") % 3).cast("int")).alias("day"))
    table = lake.write(days, "gold", "days", partition_by=["day"])
    assert spark.table(table).count() == 6
    late = days.where("id = 2").withColumn("day", F.lit("2024-02-01").cast("date"))
    lake.write(late, "gold", "days", partition_by=["day"], only_new_partitions=True)
    assert spark.table(table).count() == spark.read.parquet(lake.path("gold", "days")).count() == 7


def test_failures_of_every_micro_batch_are_counted(spark):
    root = new_run_dir(spark, "test-batches")
    spark.range(0, 120, numPartitions=120).write.parquet(f"{root}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    lake = Lakehouse(spark, f"{root}/lake", prefix=f"b_{uuid.uuid4().hex[:6]}_")
    counts = lake.append_stream(stream.observe("rules", F.count(F.lit(1)).alias("rows")), "silver", "numbers")
    assert counts["rules"]["rows"] == 120


def test_built_tables_are_tagged_and_keep_their_columns(spark, small_dir):
    summary = layers.build_sales_summary(spark, small_dir)
    assert summary.columns[0] == "order_date" and summary.count() > 0
    facts = layers.build_fact_orders(spark, small_dir)
    assert facts.count() > 0


def test_odd_payload_values(spark):
    # Payloads made up for the test.
    rows = spark.createDataFrame([('{"total_amount": "NaN", "order_id": "a"}', "2024-01-01T10:00\n")], "value string, time string")
    found = rows.select(parse_order_payload(F.col("value")).alias("p"), parse_order_time(F.col("time")).alias("t")).first()
    assert found.p.total_amount is None and found.p.order_id == "a" and found.t is None


def test_payment_mix_takes_any_amount(spark):
    # Orders made up for the test.
    rows = [("a", "2024-01-01T10:00:00", "cash", 1e40), ("b", "2024-01-01T11:00:00", "cash", 1.0)]
    bronze = spark.createDataFrame(rows, "order_id string, timestamp string, payment_method string, total_amount double")
    assert [r.amount for r in payment_mix_by_day(bronze).collect()] == [1e40]
