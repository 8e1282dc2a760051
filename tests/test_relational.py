"""Landing from a relational database: reads in slices from an embedded
(in-process) Derby database return the source rows unchanged, and later runs
land only what is new."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.config import new_run_dir
from platewise.entrypoints import changes
from platewise.sources.increments import MARKS, IncrementalLanding
from platewise.sources.relational import Database, land_tables, read_jdbc_table
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def new_database(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return Database(spark, f"jdbc:derby:{os.path.join(folder, 'db')};create=true", DERBY, slices=4)


def new_lake(spark):
    return Lakehouse(spark, new_run_dir(spark, "test"), prefix=f"jdbc_{uuid.uuid4().hex[:6]}_")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_partitioned_jdbc_read_lands_rows_unchanged(spark, small_dir):
    database = new_database(spark)
    source = RawTables(spark, small_dir).customers()
    source.write.jdbc(database.url, "CUSTOMERS", mode="overwrite", properties=DERBY)

    sliced = read_jdbc_table(spark, database.url, "CUSTOMERS", "join_date", "2020-01-01", "2025-01-01", 4, DERBY)
    assert sliced.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, sliced.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)

    report = land_tables(new_lake(spark), {"customers": sliced}).collect()[0]
    assert (report.source_table, report.rows_landed) == ("customers", source.count())
    assert report.distinct_keys == source.filter("customer_id IS NOT NULL").select("customer_id").distinct().count()


def test_text_keys_give_even_slices(spark):
    database = new_database(spark)
    # Made-up keys: one with a quote, one that a quarter of the rows share, and nulls.
    rows = [(f"k{n:03d}",) for n in range(300)] + [("o'neil",)] + [("k050",)] * 100 + [(None,)] * 5
    source = spark.createDataFrame(rows, "id string")
    source.write.jdbc(database.url, "KEYED", properties=DERBY)
    # Spark stores text as CLOB there, which Derby can't sort.
    keyed = '(SELECT CAST("id" AS VARCHAR(20)) AS "id" FROM {}) keyed'
    sliced = database.by_key(keyed.format("KEYED"), "id")
    sizes = [n for _, n in sliced.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) in (3, 4) and max(sizes) <= 205
    assert same_rows(sliced, source)
    source.limit(0).write.jdbc(database.url, "UNUSED", properties=DERBY)
    assert database.by_key(keyed.format("UNUSED"), "id").isEmpty()


def test_only_new_rows_of_a_database_are_read(spark, small_dir):
    """Three deliveries cut within equal marks, then a run with nothing new."""
    database, lake, raw = new_database(spark), new_lake(spark), RawTables(spark, small_dir)
    for turn in range(3):
        for name, mark in changes.GROWING_TABLES.items():
            third = F.ntile(3).over(Window.orderBy(mark))
            part = raw.read(name).withColumn("_turn", third).where(F.col("_turn") == turn + 1).drop("_turn")
            part.write.jdbc(database.url, name, mode="append", properties=DERBY)
        report = changes.land_relational_increments(spark, small_dir, lake, database).collect()
    for row in report:
        source, landed = raw.read(row.source_table), lake.read("bronze", row.source_table)
        assert same_rows(source, landed)
        assert (row.rows_landed, row.distinct_rows) == (source.count(), source.distinct().count())
        assert row.high_mark == source.agg(F.max(changes.GROWING_TABLES[row.source_table])).first()[0]
    tables = [*changes.GROWING_TABLES, MARKS]
    before = [sorted(lake.read("bronze", name).inputFiles()) for name in tables]
    assert changes.land_relational_increments(spark, small_dir, lake, database).collect() == report
    assert [sorted(lake.read("bronze", name).inputFiles()) for name in tables] == before


def test_a_failed_append_is_completed(spark):
    """Rows that landed before their mark was kept are neither lost nor repeated."""
    lake = new_lake(spark)
    landing = IncrementalLanding(lake)
    rows = spark.createDataFrame([(n // 2, n % 3) for n in range(20)], "second long, value long").select(
        F.timestamp_seconds("second").alias("at"), "value"
    )
    landing.land("events", "at", lambda since: rows.where("at < timestamp_seconds(4)"))
    # As if a run had stopped halfway: its last rows are there, others and the mark aren't.
    lake.write(rows.where("at = timestamp_seconds(9)").limit(1), "bronze", "events", mode="append")
    landing.land("events", "at", lambda since: rows)
    assert same_rows(lake.read("bronze", "events"), rows)
    assert landing.kept_marks() == {"events": 9_000_000}


def test_tables_without_rows_or_marks(spark):
    landing = IncrementalLanding(new_lake(spark))
    rows = spark.createDataFrame([(None, 1), (None, 1)], "at timestamp, value int")
    for part in (rows.limit(0), rows.limit(1), rows, rows):
        landing.land("events", "at", lambda since: part)
    assert [tuple(row) for row in landing.report({"events": "at"}).collect()] == [("events", 2, 1, None)]
