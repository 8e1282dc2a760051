"""Lasting tables: live tables, stored labels, erasure, and safe replacement."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from platewise.config import new_run_dir
from platewise.entrypoints import layers, live
from platewise.functions.classify import KeywordReplyModel
from platewise.plans import gold, silver
from platewise.plans.bronze import bronze_orders
from platewise.plans.erasure import PERSONAL_COLUMNS, ErasedTables
from platewise.plans.review_labels import FailedRequests, ReviewLabelStore
from platewise.sources.sinks import Lakehouse


def files_below(folder):
    return sorted(os.path.join(where, name) for where, _, names in os.walk(folder) for name in names if name.startswith("part-"))


def test_a_failed_write_leaves_the_old_rows(spark):
    root, prefix = new_run_dir(spark, "test"), f"v_{uuid.uuid4().hex[:6]}_"
    lake = Lakehouse(spark, root, prefix)
    table = lake.write(spark.range(5), "silver", "numbers", mark="first")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        lake.write(broken, "silver", "numbers", mark="second")
    assert spark.table(table).count() == 5 and lake.mark("silver", "numbers") == "first"
    lake.write(spark.range(3).withColumn("day", F.lit("2024-01-01").cast("date")), "silver", "numbers", partition_by=["day"])
    assert spark.table(table).columns == ["id", "day"] and spark.table(table).count() == 3
    # An application with a catalog of its own finds the table by its name.
    assert Lakehouse(spark, root, f"{prefix}new_").read("silver", "numbers").count() == 3
    assert lake.drop_old_versions("silver", "numbers") == []
    assert spark.table(table).count() == 3


def test_live_tables_do_not_depend_on_deliveries(spark, small_dir):
    """Half of the input, then all of it, then nothing new."""
    folder, root, prefix = new_run_dir(spark, "stored"), new_run_dir(spark, "live"), f"l_{uuid.uuid4().hex[:6]}_"
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    for name in ("customers", "restaurants", "menu_items"):
        read(name).write.parquet(f"{folder}/{name}.parquet")
    for turn in range(2):
        for name, key in (("order_messages", "offset"), ("reviews", "review_id")):
            read(name).where(F.pmod(F.xxhash64(key), F.lit(2)) == turn).write.mode("append").parquet(f"{folder}/{name}.parquet")
        found = {row.table_name: row for row in live.run_live_tables(spark, folder, root, prefix).collect()}
    facts = silver.fact_orders(bronze_orders(read("order_messages")))
    assert found["orders"].row_count == read("order_messages").count() and found["reviews"].row_count == read("reviews").count()
    assert found["fact_orders"].row_count == facts.count()
    assert found["fact_orders"].amount == found["sales_summary"].amount == facts.agg(F.sum("total_amount")).first()[0]
    lake = Lakehouse(spark, root, prefix)
    assert lake.read("gold", "sales_summary").exceptAll(gold.sales_summary(facts).select(*lake.read("gold", "sales_summary").columns)).isEmpty()
    before = files_below(root)
    again = {row.table_name: row for row in live.run_live_tables(spark, folder, root, prefix).collect()}
    assert again == found and files_below(root) == before


def test_marts_read_the_facts_of_their_lake(spark, small_dir):
    """A mart built in a lake follows the lake's own order fact, not the topic."""
    lake = Lakehouse(spark, new_run_dir(spark, "built"), f"m_{uuid.uuid4().hex[:6]}_")
    facts = layers.build_fact_orders(spark, small_dir, lake)
    one = facts.limit(1).collect()
    lake.write(spark.createDataFrame(one, facts.schema), "silver", "fact_orders")
    built = layers.build_sales_summary(spark, small_dir, lake).collect()
    assert [(row.order_date, row.total_revenue) for row in built] == [(one[0].order_date, one[0].total_amount)]
    assert lake.read("gold", "sales_summary").count() == 1


def test_texts_are_asked_about_once(spark):
    """Each request of the made-up model leaves a file, and some requests fail."""
    folder = new_run_dir(spark, "asked").removeprefix("file:")
    os.makedirs(folder)
    rows = [("R1", "great food"), ("R1", "great food"), ("R2", "Great food"), ("R3", ""), ("R4", None), ("R5", "late"), ("R6", "great food")]
    reviews = spark.createDataFrame(rows, "review_id string, review_text string")

    def opened(fails):
        def make_model():
            def reply(text):
                open(os.path.join(folder, uuid.uuid4().hex), "w").close()
                if text in fails:
                    raise ConnectionError("made up")
                return "no JSON" if text == "" else KeywordReplyModel()(text)

            return reply

        return make_model

    store = ReviewLabelStore(spark, new_run_dir(spark, "replies"))
    with pytest.raises(FailedRequests, match="1 of 4"):
        store.add(reviews, opened(["late"]), part_size=2, max_attempts=1)
    assert len(os.listdir(folder)) == 4 and store.replies().count() == 3
    assert store.add(reviews, opened([]), max_attempts=1) == 1 and len(os.listdir(folder)) == 5
    assert store.add(reviews, opened([]), max_attempts=1) == 0 and len(os.listdir(folder)) == 5
    labels = {row.review_text: row for row in store.labels(reviews).collect()}
    assert {text: (row.reviews, row.sentiment, row.is_usable) for text, row in labels.items()} == {
        "great food": (2, "positive", True), "Great food": (1, "positive", True), "": (1, None, False), "late": (1, "neutral", True)
    }
    assert labels["late"].issue_delivery == "true"


def test_erased_customers_stay_erased(spark):
    # Customers, orders and reviews made up for the test.
    lake = Lakehouse(spark, new_run_dir(spark, "erased"), f"e_{uuid.uuid4().hex[:6]}_")
    person = "customer_id string, name string, email string, city string, join_date date"
    customers = spark.createDataFrame([("C1", "Ann", "a@x", "Rome", None), ("C2", "Bo", "b@x", "Oslo", None), (None, "Cy", None, None, None)], person)
    kind = "customer_id string, op string, seq long, changed_at timestamp, name string, email string, city string, join_date date"
    changes = spark.createDataFrame([("C1", "update", 1, None, "Anna", "a@x", "Rome", None), ("C1", "DELETE", 3, None, *[None] * 4), ("C2", "delete", 2, None, *[None] * 4), ("C2", "insert", 4, None, "Bo", "b@x", "Oslo", None)], kind)
    message = '{{"order_id": "{0}", "timestamp": "2024-01-01T10:00", "restaurant_id": "R1", "customer_id": "{1}", "order_type": "dine_in", "items": [{{"item_id": "I"}}], "total_amount": 5.5, "payment_method": "cash", "order_status": "ready"}}'
    orders = bronze_orders(spark.createDataFrame([(message.format("O1", "C1").encode(),), (message.format("O2", "C2").encode(),)], "value binary"))
    reviews = spark.createDataFrame([("V1", "O1", "C1", "R1", 5, "late but great", None), ("V2", "O2", "C2", "R1", 1, "bad", None)], "review_id string, order_id string, customer_id string, restaurant_id string, rating int, review_text string, review_timestamp timestamp")
    stored = {"customers": customers, "customer_changes": changes, "order_history": orders, "orders": orders, "reviews": reviews}
    stored |= {"fact_orders": silver.fact_orders(orders), "fact_reviews": silver.fact_reviews(reviews)}
    for name, (layer, _) in PERSONAL_COLUMNS.items():
        lake.write(stored[name], layer, name)
    report = {row.table_name: tuple(row)[1:] for row in ErasedTables(lake).erase(changes).collect()}
    assert report == {"customers": (3, 2, 1), "customer_changes": (4, 4, 2)} | {name: (2, 2, 1) for name in stored if name not in ("customers", "customer_changes")}
    for name, (layer, _) in PERSONAL_COLUMNS.items():
        rows = lake.read(layer, name).collect()
        assert name == "customer_changes" or all("C1" not in row for row in rows)
        assert not any(word in str(rows) for word in ("Ann", "a@x", "late but great"))
    assert lake.read("silver", "fact_orders").agg(F.sum("total_amount")).first()[0] == 11
    assert lake.read("silver", "fact_reviews").agg(F.sum("rating")).first()[0] == 6
    # A change from before the deletion arrives late, with a customer's old row.
    lake.write(customers, "bronze", "customers")
    late = ErasedTables(lake).erase(changes.where("op = 'update'"))
    assert late.where("table_name = 'customers'").first().rows_after == 2


def test_booleans_in_text_fields_are_null(spark):
    # Payloads made up for the test.
    payloads = ['{"order_id": true, "order_status": "true", "items": false, "restaurant_id": 7}', '{"order_id": "false"}', "true", None]
    rows = bronze_orders(spark.createDataFrame([(one and one.encode(),) for one in payloads], "value binary")).collect()
    assert [(row.order_id, row.order_status, row.items, row.restaurant_id) for row in rows] == [
        (None, "true", None, "7"), ("false", None, None, None), (None, None, None, None), (None, None, None, None)
    ]
