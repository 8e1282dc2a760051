"""Properties: distributed operators against brute force (with a hot key),
independence from partitioning, sketch error bounds, sampling, learned-model
quality, plan shape, layer tags and stream restarts."""

from __future__ import annotations

import math
import os
import random
import tempfile
import uuid

from pyspark.sql import functions as F

from platewise.entrypoints import estimates, layers, models
from platewise.entrypoints.inputs import Inputs
from platewise.functions.classify import KeywordReplyModel, with_keyword_classification, with_model_classification
from platewise.operators.ranking import global_rank, lower_median
from platewise.plans import bronze, gold, silver
from platewise.plans import models as model_plans
from platewise.sources.sinks import Lakehouse


def _skewed_values(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 23}")
        rows.append((group, float(rnd.randint(-50, 50)) if i % 11 else None))
    return rows


def test_global_rank_equals_rank_over_whole_table(spark):
    df = spark.createDataFrame(_skewed_values(), "g string, v double")
    got = {(r.g, r.v, r.rank) for r in global_rank(df, "v", descending=True, ranges=5).collect()}
    values = [v for _, v in _skewed_values() if v is not None]
    expected = set()
    for g, v in _skewed_values():
        rank = None if v is None else 1 + sum(1 for w in values if w > v)
        expected.add((g, v, rank))
    assert got == expected


def test_lower_median_equals_brute_force_with_hot_group(spark):
    rows = _skewed_values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in groups.items()}
    assert got == expected


def test_lower_median_of_many_distinct_values(spark):
    rows = spark.range(100_001).selectExpr("id % 2 AS g", "(id * 7919) % 100003 AS v")
    got = {r.g: r.median for r in lower_median(rows, ["g"], "v").collect()}
    for g in (0, 1):
        values = sorted((i * 7919) % 100003 for i in range(g, 100_001, 2))
        assert got[g] == values[(len(values) + 1) // 2 - 1]


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    raw = Inputs(spark, medium_dir).raw.order_messages()
    one = gold.sales_summary(silver.fact_orders(bronze.bronze_orders(raw.repartition(1)))).collect()
    many = gold.sales_summary(silver.fact_orders(bronze.bronze_orders(raw.repartition(13)))).collect()
    assert sorted(one) == sorted(many)


def test_customer_360_one_row_per_customer_and_vip_is_platinum(spark, medium_dir):
    rows = layers.build_customer_360(spark, medium_dir).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) == layers.build_dim_customers(spark, medium_dir).count()
    assert all(r.is_vip == (r.loyalty_tier == "Platinum") for r in rows)


def test_approx_unique_customers_within_bounds(spark, medium_dir):
    approx = {r.order_date: r.approx_customers for r in estimates.approx_daily_unique_customers(spark, medium_dir).collect()}
    exact = {
        r.order_date: r.n
        for r in Inputs(spark, medium_dir).fact_orders().groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    facts = Inputs(spark, medium_dir).fact_orders()
    values = {}
    for r in facts.select("restaurant_id", "total_amount").collect():
        values.setdefault(r.restaurant_id, []).append(r.total_amount)
    for r in estimates.approx_order_value_quantiles(spark, medium_dir).collect():
        vals = sorted(values[r.restaurant_id])
        n = len(vals)
        assert r.orders == n
        for p, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            lo = sum(1 for v in vals if v < got) + 1
            hi = sum(1 for v in vals if v <= got)
            assert lo - slack <= target <= hi + slack


def test_approx_top_items_bounds(spark, medium_dir):
    items = Inputs(spark, medium_dir).fact_order_items()
    totals = {r.item_name: r.q for r in items.groupBy("item_name").agg(F.sum("item_quantity").alias("q")).collect()}
    total = sum(totals.values())
    got = {r.item_name: r.est_quantity for r in estimates.approx_top_items(spark, medium_dir).collect()}
    assert all(name in got for name, q in totals.items() if q >= 0.005 * total)
    assert all(totals[name] >= 0.0025 * total for name in got)
    assert all(abs(got[name] - totals[name]) <= 0.001 * total for name in got)


def test_sample_is_reproducible_and_sized(spark, medium_dir):
    first = sorted(estimates.sample_orders_by_restaurant(spark, medium_dir).collect())
    again = sorted(estimates.sample_orders_by_restaurant(spark, medium_dir).collect())
    assert first == again
    per = {}
    for r in first:
        per[r.restaurant_id] = per.get(r.restaurant_id, 0) + 1
    counts = Inputs(spark, medium_dir).fact_orders().groupBy("restaurant_id").agg(F.count_distinct("order_id").alias("n")).collect()
    for r in counts:
        expected = 0.01 * r.n
        assert abs(per.get(r.restaurant_id, 0) - expected) <= 4 * math.sqrt(expected) + 1


def _held_out(spark, base):
    raw = Inputs(spark, base).raw
    return model_plans.labelled_texts(raw.reviews(), raw.review_annotations()).filter(
        F.col("sentiment").isNotNull() & F.col("held_out")
    )


def test_sentiment_model_agrees_with_held_out_labels(spark, medium_dir):
    pred = models.train_review_sentiment_model(spark, medium_dir)
    joined = _held_out(spark, medium_dir).join(pred, "review_id")
    n = joined.count()
    assert n > 0
    assert joined.filter(F.col("sentiment") == F.col("predicted_sentiment")).count() >= 0.8 * n


def test_issue_models_agree_with_held_out_labels(spark, medium_dir):
    pred = models.train_review_issue_model(spark, medium_dir)
    joined = _held_out(spark, medium_dir).join(pred, "review_id")
    n = joined.count()
    for issue in ("delivery", "food_quality", "pricing", "portion_size"):
        assert joined.filter(F.col(f"issue_{issue}") == F.col(f"pred_{issue}")).count() >= 0.9 * n


def test_model_path_equals_native_classifier(spark, small_dir):
    reviews = Inputs(spark, small_dir).raw.reviews().select("review_id", "review_text")
    native = with_keyword_classification(reviews).drop("analysis_json")
    modelled = with_model_classification(reviews, KeywordReplyModel).drop("analysis_json")
    assert sorted(native.collect()) == sorted(modelled.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_classifier_keeps_python_out_of_the_plan(spark, small_dir):
    plan = _plan(Inputs(spark, small_dir).fact_reviews())
    assert "Python" not in plan and "MapInPandas" not in plan


def test_sales_summary_scans_only_the_payload(spark, small_dir):
    plan = _plan(gold.sales_summary(Inputs(spark, small_dir).fact_orders()))
    assert "ReadSchema: struct<value:binary>" in plan


def test_reference_join_is_broadcast(spark, small_dir):
    plan = _plan(layers.favourite_restaurant(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_written_tables_carry_their_layer(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lakehouse(spark, root, prefix=f"t_{uuid.uuid4().hex[:6]}_")
    lake.write(spark.range(3), "gold", "numbers")
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {lake.table('gold', 'numbers')}").collect()}
    assert props.get("quality") == "gold"
    assert lake.read("gold", "numbers").count() == 3



def test_supplied_model_is_called_once_per_review(spark, small_dir):
    calls = spark.sparkContext.accumulator(0)

    def counting_model():
        rules = KeywordReplyModel()

        def call(text):
            calls.add(1)
            return rules(text)

        return call

    reviews = Inputs(spark, small_dir).raw.reviews().select("review_id", "review_text")
    labelled = with_model_classification(reviews, counting_model)
    labelled.write.format("noop").mode("overwrite").save()
    assert calls.value == reviews.filter(F.col("review_text").isNotNull()).count()


def test_incremental_changes_do_not_depend_on_run_splits(spark, medium_dir):
    from platewise.plans.customer_changes import apply_changes_in_runs, apply_customer_changes_once, landing_order_runs

    raw = Inputs(spark, medium_dir).raw
    once = sorted(apply_customer_changes_once(raw.customers(), raw.customer_changes()).collect())
    for runs in (1, 2, 5):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        got = apply_changes_in_runs(spark, raw.customers(), landing_order_runs(raw.customer_changes(), runs), root)
        assert sorted(got.collect()) == once
