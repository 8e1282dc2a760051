"""Broker options, the chat-model client interface, and late-order
restatement of the daily mart."""

from __future__ import annotations

import io
import json
import os
import tempfile
import uuid
from platewise.functions import classify


def test_chat_model_client_sends_prompt_and_returns_reply(monkeypatch):
    sent = {}

    class FakeResponse(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        sent["body"] = json.loads(request.data.decode("utf-8"))
        sent["auth"] = request.get_header("Authorization")
        # A reply made up for the test.
        reply = {"choices": [{"message": {"content": '{"sentiment": "negative"}'}}]}
        return FakeResponse(json.dumps(reply).encode("utf-8"))

    monkeypatch.setattr(classify.urllib.request, "urlopen", fake_urlopen)
    model = classify.ChatCompletionsModel("https://model.example/v1/chat/completions", "reviewer", "test-key")
    assert model("Cold food.") == '{"sentiment": "negative"}'
    assert sent["body"]["model"] == "reviewer"
    assert sent["body"]["messages"][0]["content"].endswith("Cold food.")
    assert sent["auth"] == "Bearer test-key"


def test_failing_model_calls_are_retried_then_raised(monkeypatch):
    monkeypatch.setattr(classify.time, "sleep", lambda s: None)
    calls = []

    def flaky(text):
        calls.append(text)
        if len(calls) < 3:
            raise OSError("temporary")
        return "{}"

    assert classify.call_with_retry(flaky, "x", 3) == "{}"
    calls.clear()

    def broken(text):
        calls.append(text)
        raise OSError("down")

    try:
        classify.call_with_retry(broken, "x", 2)
        raise AssertionError("expected a failure")
    except OSError:
        assert len(calls) == 2


def test_review_jobs_take_a_callers_model(spark, small_dir):
    from platewise.entrypoints import estimates, layers

    # A made-up model that calls every review negative.
    def make_model():
        return lambda text: '{"sentiment": "negative", "issue_delivery": true}'

    for found in (layers.build_fact_reviews(spark, small_dir, make_model), estimates.classify_reviews_model(spark, small_dir, make_model)):
        rows = found.where("review_text IS NOT NULL").select("sentiment", "issue_delivery").distinct().collect()
        assert [tuple(r) for r in rows] == [("negative", "true")]


def test_keyword_model_and_expressions_split_words_alike(spark):
    from platewise.functions.classify import KeywordReplyModel, with_keyword_classification, with_model_classification

    texts = spark.createDataFrame([("\u00b2great food",), ("late_cold",), ("5tiny",), ("",)], "review_text string")
    native = with_keyword_classification(texts).drop("analysis_json").collect()
    assert sorted(native) == sorted(with_model_classification(texts, KeywordReplyModel).drop("analysis_json").collect())
