"""Intermediate tables in the cluster's shared checkpoint folder, and the keys
that operators use to name rows of a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.config import new_run_dir

ROW_KEYS = ["_id_key", "_text_key"]


class Workspace:
    """Parquet tables that one run of an operator writes and reads again.

    Written tables cut the lineage and survive the loss of executors.  All lie
    in a new folder of their own below ``spark.checkpoint.dir``; ``drop``
    removes a table that the same workspace wrote, once nothing reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and return the stored rows."""
        df.write.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name not in self._written:
                raise ValueError(f"{name!r} was not written by this workspace")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)


def splittable(df: DataFrame) -> DataFrame:
    """Keep a join above ``df`` free to split hot keys.

    Adaptive execution splits a skewed join only if both sides are shuffled for
    the join itself, which an aggregate already placed by the join key is not.
    """
    return df.hint("rebalance")


def row_keys(prefix: str = "") -> list[Column]:
    """``ROW_KEYS``: they tell documents apart even if ids repeat or are null."""
    return [
        F.coalesce(F.col(f"{prefix}doc_id").cast("string"), F.lit("")).alias("_id_key"),
        F.xxhash64(f"{prefix}text").alias("_text_key"),
    ]


def retain(docs: DataFrame, keepers: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``keepers`` (distinct ``ROW_KEYS``), with the
    columns of ``docs``; of rows repeated in full, one is returned.

    Columns that ``keepers`` has besides are returned too.  The key holds the
    document id, so a large group of copies is spread over the tasks, and
    picking one of repeated rows reuses the join's partitioning.
    """
    whole = docs.select(F.struct("*").alias("_doc"))
    place = F.row_number().over(Window.partitionBy(*ROW_KEYS).orderBy(*ROW_KEYS))
    once = whole.select("_doc", *row_keys("_doc.")).join(keepers.hint("shuffle_hash"), ROW_KEYS)
    return once.withColumn("_place", place).where("_place = 1").drop("_place", *ROW_KEYS)


def packed(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``_text`` for Python code to read, and ``_doc`` with the columns ``carry``
    (all by default) to hand through it; no other column can clash then."""
    return docs.select(F.struct(*(carry or ["*"])).alias("_doc"), F.col("text").alias("_text"))


def is_held_out() -> Column:
    """Documents that are never learned from: a quarter, chosen by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int) -> list[tuple[str, int]]:
    """Texts and 0/1 labels to train on: up to ``per_class`` documents of each
    label, of at most ``max_bytes`` bytes each, so the sample has a fixed bound.

    Held-out documents and those with contradictory labels are left out.  The
    choice depends on ids only, so reruns pick the same documents.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("_low"), F.max(label).alias("_label"))
        .where("_low = _label")
        .where(~is_held_out())
        .select("doc_id", "_label")
    )
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, max_bytes))
    rows: list[tuple[str, int]] = []
    for value in (0, 1):
        chosen = agreed.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        found = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(per_class).toArrow()
        rows += [(text, value) for text in found["text"].to_pylist()]
    return rows
