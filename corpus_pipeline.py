"""From raw documents to training tokens.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of the stored tables.  ``run`` writes
every step's result to the shared folder and reads it again for the next, so a
lost executor costs no more than the current step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platewise.llm import byte_tokens, chosen_path, curriculum, exact_copies, language
from platewise.llm.storage import Workspace, retain


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear.  Null and empty texts and those without a
    letter have none; repeated rows stay."""
    found = language.identify_languages(docs, language.learn_dictionaries(docs))
    return found.where("not rejected").select("_doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: that with the largest id, null being smallest.  A
    null text equals an empty one; of rows repeated in full one stays."""
    index = exact_copies.DigestIndex(spark, Workspace(spark, "digest-index").path("digests"))
    return retain(docs, exact_copies.find_copies(docs, index).where("kept").select(*exact_copies.ROW_KEYS)).select("_doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.
    Texts without words are in no group and stay."""
    kept = chosen_path.group_near_copies(docs).where("kept").select(*chosen_path.ROW_KEYS)
    return retain(docs, kept).select("_doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, zero to two times, and in the order in which training
    reads them, each with its whole text.  A null source is one of its own; texts
    without words are not read."""
    return curriculum.training_order(docs, curriculum.mix_sources(docs))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, which are decoded again and compared with
    the text; the tokenizer lies in ``TOKENIZER_DIR``."""
    encoded = byte_tokens.encode_texts(docs, byte_tokens.read_ranks(os.environ["TOKENIZER_DIR"]), verify=True)
    return encoded.select("_doc.*", "n_tokens", "token_ids")


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_documents", distinct_documents),
    ("mixed_sources", mixed_sources),
    ("training_tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
