"""Learned review classifiers and agreement with human labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from platewise.config import new_run_dir
from platewise.entrypoints.inputs import Inputs
from platewise.plans import models


def train_review_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train sentiment on non-held-out labelled reviews, store the model with
    the run, and label every review with non-blank text."""
    inputs = Inputs(spark, base_dir)
    labelled = models.labelled_texts(inputs.raw.reviews(), inputs.raw.review_annotations())
    model = models.train_sentiment_model(labelled)
    path = new_run_dir(spark, "sentiment-model")
    model.write().overwrite().save(path)
    # Score with the stored model: it carries no training summary, whose
    # references to the training session must not be shipped to tasks.
    stored = PipelineModel.load(path)
    return models.predict_sentiment(stored, models.review_texts(inputs.raw.reviews()))


def train_review_issue_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train one model per issue flag and flag every review with non-blank text."""
    inputs = Inputs(spark, base_dir)
    labelled = models.labelled_texts(inputs.raw.reviews(), inputs.raw.review_annotations())
    issue_models = models.train_issue_models(labelled)
    root = new_run_dir(spark, "issue-models")
    stored = {}
    for issue, model in issue_models.items():
        model.write().overwrite().save(f"{root}/{issue}")
        stored[issue] = PipelineModel.load(f"{root}/{issue}")
    return models.predict_issues(stored, models.review_texts(inputs.raw.reviews()))


def classifier_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the keyword classifier with human labels, per label."""
    inputs = Inputs(spark, base_dir)
    return models.classifier_agreement(inputs.raw.review_annotations(), inputs.fact_reviews())


def annotation_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement between two annotators of the same review, per label."""
    return models.annotation_agreement(Inputs(spark, base_dir).raw.review_annotations())
