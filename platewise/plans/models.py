"""Learned review classifiers and agreement with human labels.

Models are Spark ML pipelines: letter-run words, hashed term frequencies
weighted by IDF, then L1-regularised logistic regression (multinomial for
sentiment, one binary model per issue).  The L1 penalty keeps few, telling
words, which generalises well from a few hundred labels.  Feature extraction
and scoring run in the executors; only the optimiser's coefficient vector
lives on the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.selection import first_per_key
from platewise.schemas import REVIEW_ISSUES

LABELS = ["sentiment"] + [f"issue_{i}" for i in REVIEW_ISSUES]
# Hashed word buckets: review vocabulary runs to a few thousand words; each
# optimiser iteration moves a dense gradient of this size.
FEATURE_SPACE = 1 << 13
# Training rows per partition: each optimiser iteration is one job over the
# training set, so a few hundred labels should not be spread over many tasks.
ROWS_PER_TRAINING_PARTITION = 50_000


def _sized_for_training(df: DataFrame) -> DataFrame:
    """Deal a training set to partitions of about 50,000 rows.

    Only the labelled rows move; the joins that made them keep their tasks.
    """
    rows = df.count()
    wanted = max(1, math.ceil(rows / ROWS_PER_TRAINING_PARTITION))
    return df.repartition(wanted)


def _classifier(**kwargs) -> LogisticRegression:
    return LogisticRegression(maxIter=30, regParam=0.01, elasticNetParam=1.0, tol=1e-4, **kwargs)


def is_held_out(review_id: F.Column) -> F.Column:
    """Reviews kept out of training: the id's last character is an even digit."""
    return F.substring(review_id, -1, 1).isin("0", "2", "4", "6", "8")


def review_texts(reviews: DataFrame) -> DataFrame:
    """One row per review id with non-blank text (copies share an id)."""
    return (
        reviews.filter(F.col("review_text").isNotNull() & (F.col("review_text").rlike(r"\S")))
        .select("review_id", "review_text")
        .dropDuplicates(["review_id"])
    )


def first_labels(annotations: DataFrame) -> DataFrame:
    """One label set per review: that of the lowest annotator id."""
    return first_per_key(annotations, ["review_id"], [F.col("annotator_id")], LABELS)


def labelled_texts(reviews: DataFrame, annotations: DataFrame) -> DataFrame:
    """Review texts with their labels (NULL when unlabelled) and hold-out flag."""
    return (
        review_texts(reviews)
        .join(first_labels(annotations), "review_id", "left")
        .withColumn("held_out", is_held_out(F.col("review_id")))
    )


def _featurizer() -> list:
    return [
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=FEATURE_SPACE),
        IDF(inputCol="_tf", outputCol="features"),
    ]


def train_sentiment_model(labelled: DataFrame) -> PipelineModel:
    """Fit on labelled reviews that are not held out.  The model ends by naming
    the class, so a stored copy gives labels without anything beside it."""
    train = _sized_for_training(labelled.filter(F.col("sentiment").isNotNull() & ~F.col("held_out"))).persist()
    try:
        indexer = StringIndexer(inputCol="sentiment", outputCol="label").fit(train)
        names = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels)
        return Pipeline(stages=[*_featurizer(), _classifier(family="multinomial"), names]).fit(indexer.transform(train))
    finally:
        train.unpersist()


def predict_sentiment(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``review_id`` and ``predicted_sentiment`` for each text."""
    return model.transform(texts).select("review_id", "predicted_sentiment")


def train_issue_models(labelled: DataFrame) -> dict[str, PipelineModel]:
    """One binary model per issue flag, fit on labelled, non-held-out reviews."""
    train = labelled.filter(F.col("sentiment").isNotNull() & ~F.col("held_out"))
    features = Pipeline(stages=_featurizer()).fit(train)
    # Four models read the same features: keep them (memory, spilling to disk).
    featured = _sized_for_training(
        features.transform(train).select("features", *[f"issue_{i}" for i in REVIEW_ISSUES])
    ).persist()
    models = {}
    try:
        for issue in REVIEW_ISSUES:
            data = featured.withColumn("label", F.col(f"issue_{issue}").cast("double"))
            lr = _classifier().fit(data)
            models[issue] = PipelineModel(stages=[*features.stages, lr])
    finally:
        featured.unpersist()
    return models


def predict_issues(models: dict[str, PipelineModel], texts: DataFrame) -> DataFrame:
    """``review_id`` and one boolean prediction per issue."""
    out = texts.select("review_id", "review_text")
    for issue, model in models.items():
        scored = model.transform(out).withColumn(f"pred_{issue}", F.col("prediction") == 1.0)
        out = scored.select(*out.columns, f"pred_{issue}")
    return out.drop("review_text")


def agreement_rows(counts: DataFrame, pairs_col: str, per_label: dict[str, str]) -> DataFrame:
    """Turn one aggregate row into one row per label with the agreement share."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("label"), F.col(agreed).alias("agreed"))
                for label, agreed in per_label.items()
            ]
        )
    )
    return counts.select(rows.alias("r"), F.col(pairs_col).alias("_n")).select(
        "r.label", F.col("_n"), "r.agreed", (F.col("r.agreed") / F.col("_n")).alias("agreement")
    )


def classifier_agreement(annotations: DataFrame, reviews_fact: DataFrame) -> DataFrame:
    """Per label, annotation rows paired with the classifier's result for the
    same review, and how many agree (flags compared as text, ignoring case)."""
    fact = reviews_fact.select("review_id", *LABELS).distinct()
    human = annotations.select("review_id", *[F.col(c).alias(f"_h_{c}") for c in LABELS])
    pairs = human.join(fact, "review_id")

    def agrees(c: str) -> F.Column:
        if c == "sentiment":
            return F.col(c) == F.col(f"_h_{c}")
        return F.lower(F.col(c)) == F.lower(F.col(f"_h_{c}").cast("string"))

    counts = pairs.agg(F.count(F.lit(1)).alias("pairs"), *[F.count_if(agrees(c)).alias(f"_a_{c}") for c in LABELS])
    out = agreement_rows(counts, "pairs", {c: f"_a_{c}" for c in LABELS})
    return out.select("label", F.col("_n").alias("pairs"), "agreed", "agreement")


def annotation_agreement(annotations: DataFrame) -> DataFrame:
    """Per label, reviews labelled by exactly two different annotators and how
    many of them got the same label from both."""
    per_review = (
        annotations.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("annotator_id").alias("_annotators"),
            *[(F.min(c) == F.max(c)).alias(f"_same_{c}") for c in LABELS],
        )
        .filter((F.col("_rows") == 2) & (F.col("_annotators") == 2))
    )
    counts = per_review.agg(
        F.count(F.lit(1)).alias("reviews"), *[F.count_if(f"_same_{c}").alias(f"_a_{c}") for c in LABELS]
    )
    out = agreement_rows(counts, "reviews", {c: f"_a_{c}" for c in LABELS})
    return out.select("label", F.col("_n").alias("reviews"), "agreed", "agreement")
