"""Review classification.

Two classifiers share one reply format, a JSON object with ``sentiment`` and
a flag and a reason for each of four issues:

* ``keyword_reply`` is the default, written in native Spark expressions (no
  Python in the plan).  It is a deterministic stand-in for a language model:
  words are maximal letter runs of the lower-cased text, sentiment follows the
  larger count of positive or negative words (neutral on a tie), an issue is
  flagged when one of its words occurs and its reason is the leftmost such
  word.
* ``classify_with_model`` sends each text to a caller-supplied chat model from
  ``mapInPandas``: one client per partition, bounded retries, NULL text gives
  a NULL reply.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.config import ship_package
from platewise.operators.evaluation import computed_once
from platewise.schemas import REVIEW_ISSUES, REVIEW_REPLY, REVIEW_REPLY_COLUMNS

#: Opens a chat model on an executor; the model turns a text into its reply.
MakeModel = Callable[[], Callable[[str], str]]

# Keyword lists of the offline classifier.
POSITIVE_WORDS = ["great", "delicious", "excellent", "fresh"]
NEGATIVE_WORDS = ["terrible", "awful", "bad", "worst"]
ISSUE_WORDS = {
    "delivery": ["late", "delayed", "slow"],
    "food_quality": ["cold", "stale", "burnt", "soggy"],
    "pricing": ["overpriced", "expensive"],
    "portion_size": ["tiny", "small", "skimpy"],
}


def _whole_word_pattern(words: list[str]) -> str:
    """Regex matching any of ``words`` as a maximal run of letters."""
    return r"(?<!\p{L})(" + "|".join(words) + r")(?!\p{L})"


def keyword_reply(text: Column) -> Column:
    """The keyword classifier's reply as a struct of the nine reply fields.

    NULL text gives a NULL struct.
    """
    lowered = F.lower(text)
    positives = F.regexp_count(lowered, F.lit(_whole_word_pattern(POSITIVE_WORDS)))
    negatives = F.regexp_count(lowered, F.lit(_whole_word_pattern(NEGATIVE_WORDS)))
    fields = [
        F.when(positives > negatives, "positive")
        .when(negatives > positives, "negative")
        .otherwise("neutral")
        .alias("sentiment")
    ]
    for issue in REVIEW_ISSUES:
        pattern = _whole_word_pattern(ISSUE_WORDS[issue])
        fields.append(
            F.when(lowered.rlike(pattern), "true").otherwise("false").alias(f"issue_{issue}")
        )
        fields.append(F.regexp_extract(lowered, pattern, 1).alias(f"issue_{issue}_reason"))
    return F.when(text.isNotNull(), F.struct(*fields))


def reply_json(reply: Column) -> Column:
    """The reply struct serialized as the JSON object a model would return."""
    return F.when(reply.isNotNull(), F.to_json(reply))


def parse_reply(reply_text: Column) -> Column:
    """Extract the nine reply fields from a model's JSON reply, as text.

    JSON booleans and quoted flags both become ``true``/``false``; a reply
    that is not a bare JSON object (for instance a fenced one) gives NULLs.
    """
    return F.from_json(reply_text, REVIEW_REPLY)


def with_keyword_classification(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add ``analysis_json`` and the nine reply columns from the keyword classifier."""
    # The reply is evaluated once per row even when rules filter on it.
    replied = computed_once(df, *[F.col(c) for c in df.columns], keyword_reply(F.col(text_col)).alias("_reply"))
    return replied.select(
        *df.columns,
        reply_json(F.col("_reply")).alias("analysis_json"),
        *[F.col(f"_reply.{c}").alias(c) for c in REVIEW_REPLY_COLUMNS],
    )


def with_model_classification(
    df: DataFrame,
    make_model: MakeModel,
    text_col: str = "review_text",
    max_attempts: int = 3,
) -> DataFrame:
    """Add ``analysis_json`` from a chat model, then the nine parsed reply columns."""
    replied = classify_with_model(df, make_model, text_col, "analysis_json", max_attempts)
    parsed = parse_reply(F.col("analysis_json"))
    return replied.withColumn("_reply", parsed).select(
        *df.columns,
        "analysis_json",
        *[F.col(f"_reply.{c}").alias(c) for c in REVIEW_REPLY_COLUMNS],
    )


def classify_with_model(
    df: DataFrame,
    make_model: MakeModel,
    text_col: str = "review_text",
    reply_col: str = "analysis_json",
    max_attempts: int = 3,
) -> DataFrame:
    """Call a chat model once per row, in Arrow batches, one client per partition.

    ``make_model`` runs on the executor and returns ``text -> reply text``.
    Failed calls are retried with backoff up to ``max_attempts`` times, after
    which the task fails (Spark then retries the task).  Since a retried task
    calls the model again, store the replies before any mart reads them.
    """
    ship_package(df.sparkSession)
    out_schema = T.StructType(df.schema.fields + [T.StructField(reply_col, T.StringType())])

    def run(batches: Iterator) -> Iterator:
        model = make_model()
        for pdf in batches:
            replies = []
            for text in pdf[text_col]:
                replies.append(None if text is None else call_with_retry(model, text, max_attempts))
            pdf[reply_col] = replies
            yield pdf

    return df.mapInPandas(run, out_schema)


def call_with_retry(model: Callable[[str], str], text: str, max_attempts: int) -> str:
    for attempt in range(1, max_attempts + 1):
        try:
            return model(text)
        except Exception:
            if attempt == max_attempts:
                raise
            time.sleep(min(2.0**attempt, 30.0))
    raise RuntimeError("unreachable")


REVIEW_PROMPT = (
    "Classify this restaurant review. Reply with one JSON object only, with the keys "
    "sentiment (positive, neutral or negative), and for each of issue_delivery, "
    "issue_food_quality, issue_pricing and issue_portion_size the value 'true' or "
    "'false' plus a matching key ending in _reason with a short reason or an empty "
    "string.\n\nReview: "
)


class ChatCompletionsModel:
    """Client for an OpenAI-compatible ``/chat/completions`` HTTP endpoint.

    Construct it inside ``make_model`` so each partition opens its own client;
    the API key is passed in by the caller and never logged.
    """

    def __init__(self, url: str, model: str, api_key: str, timeout: float = 60.0):
        self.url = url
        self.model = model
        self._api_key = api_key
        self.timeout = timeout

    def __call__(self, text: str) -> str:
        body = json.dumps(
            {
                "model": self.model,
                "messages": [{"role": "user", "content": REVIEW_PROMPT + text}],
            }
        ).encode("utf-8")
        request = urllib.request.Request(
            self.url,
            data=body,
            headers={
                "Content-Type": "application/json",
                "Authorization": f"Bearer {self._api_key}",
            },
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            payload = json.loads(response.read().decode("utf-8"))
        return payload["choices"][0]["message"]["content"]


class KeywordReplyModel:
    """The keyword rules as a per-row model (text -> JSON reply text).

    Lets the model path run offline; its replies equal ``keyword_reply``.
    """

    def __call__(self, text: str) -> str:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        positives = sum(w in POSITIVE_WORDS for w in words)
        negatives = sum(w in NEGATIVE_WORDS for w in words)
        if positives > negatives:
            sentiment = "positive"
        elif negatives > positives:
            sentiment = "negative"
        else:
            sentiment = "neutral"
        reply = {"sentiment": sentiment}
        for issue in REVIEW_ISSUES:
            hits = [w for w in words if w in ISSUE_WORDS[issue]]
            reply[f"issue_{issue}"] = "true" if hits else "false"
            reply[f"issue_{issue}_reason"] = hits[0] if hits else ""
        return json.dumps(reply, separators=(",", ":"))
