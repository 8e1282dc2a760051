"""A lasting store of model replies, one per distinct review text.

Texts are compared exactly.  New ones are sent to the model part by part, and the
replies of each part are stored before the next one starts.  A request that fails
costs only its own text, which the next run asks about again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.config import materialize, ship_package
from platewise.functions.classify import MakeModel, call_with_retry, keyword_reply, parse_reply, reply_json
from platewise.schemas import REVIEW_ISSUES, SENTIMENTS


class FailedRequests(RuntimeError):
    """Some texts have no reply yet; all replies that came are stored."""


def _ask(texts: DataFrame, make_model: MakeModel, max_attempts: int) -> DataFrame:
    """Replies to ``review_text``; a text whose requests all fail gets NULL."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator) -> Iterator:
        model = make_model()
        for batch in batches:
            replies = []
            for text in batch["review_text"]:
                try:
                    replies.append(call_with_retry(model, text, max_attempts))
                except Exception:
                    replies.append(None)
            batch["analysis_json"] = replies
            yield batch

    return texts.select("review_text").mapInPandas(run, "review_text string, analysis_json string")


class ReviewLabelStore:
    """Replies kept in the folder ``path`` on shared storage."""

    schema = "review_text string, analysis_json string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def replies(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, reviews: DataFrame, make_model: MakeModel | None = None, part_size: int = 100_000, max_attempts: int = 3) -> int:
        """Ask about every text of ``reviews`` that has no stored reply, and return
        how many there were.

        Without ``make_model`` the keyword classifier replies.  Raises
        :class:`FailedRequests` at the end if some texts stay without a reply."""
        texts = reviews.where("review_text is not null").select("review_text").distinct()
        new = materialize(texts.join(self.replies().select("review_text"), "review_text", "left_anti"))
        count = new.count()
        if make_model is None:
            replied = new.select("review_text", reply_json(keyword_reply(F.col("review_text"))).alias("analysis_json"))
            if count:
                replied.write.mode("append").parquet(self.path)
            return count
        parts = ceil(count / part_size)
        for part in range(parts):
            chosen = new.where(F.pmod(F.xxhash64("review_text"), F.lit(parts)) == part)
            # Written once with the failures, so that no request is made twice.
            answered = materialize(_ask(chosen, make_model, max_attempts))
            answered.where("analysis_json is not null").write.mode("append").parquet(self.path)
        missing = new.join(self.replies().select("review_text"), "review_text", "left_anti").count() if count else 0
        if missing:
            raise FailedRequests(f"{missing} of {count} texts have no reply; run again to ask for them")
        return count

    def labels(self, reviews: DataFrame) -> DataFrame:
        """One row per distinct text of ``reviews`` that has a reply: the number of
        ``reviews`` with it, the raw reply, its labels, and whether its sentiment
        is one of the known ones (``is_usable``)."""
        counts = reviews.where("review_text is not null").groupBy("review_text").agg(F.count_distinct("review_id").alias("reviews"))
        stored = self.replies().dropDuplicates(["review_text"])
        read = counts.join(stored, "review_text").select("*", parse_reply(F.col("analysis_json")).alias("reply"))
        return read.select(
            "review_text",
            "reviews",
            "analysis_json",
            "reply.sentiment",
            *[f"reply.issue_{issue}" for issue in REVIEW_ISSUES],
            F.coalesce(F.col("reply.sentiment").isin(SENTIMENTS), F.lit(False)).alias("is_usable"),
        )
