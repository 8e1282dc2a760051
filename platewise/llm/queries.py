"""The operators applied to the stored tables of one folder.

Each function takes the session and the folder, and returns one row per row of
its table.  Models are learned from the folder's own labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    byte_tokens,
    chosen_path,
    curriculum,
    exact_copies,
    filter_audit,
    language,
    quality,
    secret_scan,
    state_model,
    toxicity,
)
from platewise.llm.storage import Workspace, is_held_out, labelled_sample
from platewise.llm.url_rules import ALLOW, BLOCK, UrlFilter, judge_urls
from platewise.llm.vector_groups import group_vectors
from platewise.sources.tables import RawTables

#: Hosts and folders that are known to be wanted or not.
URL_FILTER = UrlFilter(
    rules=(
        ("com/", ALLOW),
        ("example.com/en/", BLOCK),
        ("www.example.com/en/", ALLOW),
        ("net/es/", BLOCK),
        ("net/fr/", BLOCK),
    )
)

QUALITY_LIMIT = 0.7
TOXICITY_LIMIT = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    tables = RawTables(spark, base_dir)
    return tables.spread(tables.read(name))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the limit."""
    docs, settings = _table(spark, base_dir, "documents"), quality.AttentionSettings()
    labels = _table(spark, base_dir, "labels")
    sample = labelled_sample(docs, labels, "quality", settings.per_class, settings.max_bytes)
    scored = quality.score_quality(docs, quality.train_attention(sample, settings), ["doc_id"])
    return _scored(scored, "quality", QUALITY_LIMIT)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the limit."""
    docs, settings = _table(spark, base_dir, "documents"), toxicity.SubwordSettings()
    labels = _table(spark, base_dir, "labels")
    sample = labelled_sample(docs, labels, "toxic", settings.per_class, settings.max_bytes)
    scored = toxicity.score_toxicity(docs, toxicity.train_subwords(sample, settings), ["doc_id"])
    return _scored(scored, "toxicity", TOXICITY_LIMIT)


def _scored(scored: DataFrame, score: str, limit: float) -> DataFrame:
    return scored.select("_doc.doc_id", F.col(score).alias("score")).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document."""
    docs = _table(spark, base_dir, "documents")
    found = language.identify_languages(docs, language.learn_dictionaries(docs), carry=["doc_id"])
    return found.select("_doc.doc_id", "lang_pred", "score", "rejected").select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep every page, by its url."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_FILTER)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each text, found with a new digest index."""
    index = exact_copies.DigestIndex(spark, Workspace(spark, "digest-index").path("digests"))
    copies = exact_copies.find_copies(_table(spark, base_dir, "documents"), index)
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return group_vectors(_table(spark, base_dir, "embeddings"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what
    they decode to.  The tokenizer's files lie in the folder ``TOKENIZER_DIR``."""
    ranks = byte_tokens.read_ranks(os.environ["TOKENIZER_DIR"])
    encoded = byte_tokens.encode_texts(_table(spark, base_dir, "documents"), ranks, ["doc_id"])
    return byte_tokens.decode_tokens(encoded, ranks).select(
        "_doc.doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = chosen_path.group_near_copies(_table(spark, base_dir, "documents"), chosen_path.JoinSettings(words=4))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    mixed = curriculum.mix_sources(_table(spark, base_dir, "documents"))
    mixed = Workspace(spark, "source-mix").save(mixed.withColumn("position", curriculum.first_position()), "mixed")
    return mixed.orderBy("position").select("doc_id", "source", "size", "source_size", "target", "taken", "position")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, found with a new scan ledger."""
    ledger = secret_scan.ScanLedger(spark, Workspace(spark, "scan-ledger").path("scans"))
    found = secret_scan.scan_documents(_table(spark, base_dir, "documents"), ledger)
    base = ("assign", "access", "hex")
    kinds = F.transform("spans", lambda one: one["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
        secret_scan.joined_spans().alias("spans"),
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from every source, in each of their orders."""
    return filter_audit.audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, by word frequencies and by a hidden
    Markov model, both learned from four fifths of the documents."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = state_model.learn_states(docs.where(~held_out))
    scored = state_model.score_texts(docs, model, ["doc_id"]).select("_doc.doc_id", "*")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
