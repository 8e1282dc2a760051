"""Exact de-duplication against a lasting index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, matched with the index by a sort-merge anti-join that
does not move the index, and what is new is appended.
"""

from __future__ import annotations

import hashlib
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import ROW_KEYS, Workspace, row_keys


def text_digest() -> Column:
    """SHA-256 of the text with A-Z (no other letters) lower-cased."""
    text = F.coalesce("text", F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.unhex(F.sha2(lowered, 256))


class DigestIndex:
    """Digests of all texts seen so far, with the row that represents each.

    ``path`` is a folder on shared storage and may hold an index from earlier
    runs.  The number of buckets (the session's shuffle partitions by default) is
    stored beside a new index; opening one with another number is an error.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        layout = f"{path.rstrip('/')}-layout"
        wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("ignore").parquet(layout)
        self.buckets = spark.read.parquet(layout).first()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"the index in {path} has {self.buckets} buckets, not {buckets}")
        self.table = f"text_digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add the digests of ``groups`` that the index does not hold yet."""
        new = groups.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new = new.select("digest", "keep_id", "keep_row", F.lit(batch).alias("batch"))
        new.repartition(self.buckets, "digest").write.insertInto(self.table)


def find_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Match ``docs`` with each other and with everything in ``index``.

    ``batch`` names this delivery of documents.  If a run fails after its texts
    were added to the index, running it again under the same name keeps the same
    documents; without a name, each run is a delivery of its own.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stands for the text), ``group_size`` (rows of ``docs`` with this text),
    ``kept``, ``text_sha256`` and the row keys.  Of new equal texts the largest
    id stays; a text from an earlier run keeps its earlier document.  A null
    text counts as empty and a null id as smaller than all others; exactly one
    of rows repeated in full is kept.
    """
    work = Workspace(docs.sparkSession, "exact-copies")
    batch = batch or uuid.uuid4().hex
    rows = docs.select("doc_id", text_digest().alias("digest"), *row_keys())
    rows = work.save(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    best = F.max(F.struct("doc_id", "row"))
    groups = rows.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
    groups = work.save(
        groups.select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "groups",
    )
    index.append(groups, batch)
    chosen = groups.select("digest", "group_size", F.col("keep_id").alias("new_id"), F.col("keep_row").alias("new_row"))
    own = F.col("batch") == batch
    settled = index.read().hint("merge").join(chosen, "digest").select(
        "digest", "group_size", F.when(own, F.col("new_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.when(own, F.col("new_row")).alias("kept_row")
    )
    return rows.join(work.save(settled, "settled"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *ROW_KEYS,
    )
