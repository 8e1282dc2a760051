"""Secret scans with a ledger of what has been scanned.

Every version of a text is a blob named by the digest of its content.  The
ledger says which rules, by version, have been run over which blob; a scan runs
only what is missing, once per blob, and findings are joined back to every
document that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import Workspace, splittable


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``keep`` decides over a match of ``pattern``; a change
    of either needs a new ``version``, which makes every blob due again."""

    kind: str
    version: int
    pattern: str
    keep: Callable[[re.Match], bool] = lambda match: True

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Kinds in the order in which spans of equal start are listed.  Runs of one
#: character class are matched with their least length at once, which finds the
#: same runs as matching all and dropping short ones.
RULES = (
    Rule(
        "assign",
        1,
        r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        lambda match: len(match[1]) >= 6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = "struct<rule:string,start:int,end:int>"


def find_spans(text: str, rules: list[Rule]) -> list[dict]:
    """Matches of the rules in ``text`` as code-point offsets, end exclusive."""
    return [
        {"rule": rule.key, "start": match.start(), "end": match.end()}
        for rule in rules
        for match in re.finditer(rule.pattern, text)
        if rule.keep(match)
    ]


class ScanLedger:
    """Scans recorded so far in a folder on shared storage: per blob and scan,
    the rules that were run (``rules``) and what they found (``spans``)."""

    schema = f"blob binary, rules array<string>, spans array<{FOUND}>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, scans: DataFrame) -> None:
        scans.select("blob", "rules", "spans").write.mode("append").parquet(self.path)


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Run the rules named in ``rules`` of each row over its ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                find_spans(text.as_py() or "", [rule for rule in rules if rule.key in due.as_py()])
                for text, due in zip(batch["text"], batch["rules"], strict=True)
            ]
            kind = pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], batch["rules"], pa.array(spans, pa.list_(kind))], ["blob", "rules", "spans"]
            )

    return texts.select("blob", "rules", "text").mapInArrow(run, ScanLedger.schema)


def scan_documents(docs: DataFrame, ledger: ScanLedger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; by start, then by rule order)
    for every row of ``docs``.

    Only pairs of blob and rule version that the ledger lacks are scanned, and
    are then added to it.  Spans of replaced rule versions are left out.  A null
    text counts as empty, which has no findings.
    """
    work = Workspace(docs.sparkSession, "secret-scan")
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    # The document that lends its text to the scan of a blob.
    holder = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    paths = work.save(blobs.select("doc_id", "blob", holder.alias("holder")), "paths")

    current = F.array(*[F.lit(rule.key) for rule in rules])
    covered = ledger.read().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("covered"))
    due = (
        paths.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(covered, "blob", "left")
        .select("blob", "holder", F.array_except(current, F.coalesce("covered", F.array())).alias("rules"))
        .where(F.size("rules") > 0)
    )
    texts = blobs.withColumn("holder", holder).join(splittable(due).hint("shuffle_hash"), ["blob", "holder"])
    ledger.append(_scan(texts, rules))

    place = F.create_map(*[F.lit(x) for k, rule in enumerate(rules) for x in (rule.key, k)])
    known = (
        ledger.read()
        .select("blob", F.explode("spans").alias("span"))
        .where(F.col("span.rule").isin([rule.key for rule in rules]))
        .groupBy("blob")
        .agg(F.collect_set(F.struct("span.start", place[F.col("span.rule")].alias("place"), "span.end", "span.rule")).alias("found"))
    )
    kind = lambda one: F.substring_index(one["rule"], "@", 1).alias("kind")
    spans = F.transform(F.array_sort("found"), lambda one: F.struct(kind(one), one["start"], one["end"]))
    found = work.save(known.select("blob", spans.alias("spans")), "found")
    return paths.join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")
    )


def joined_spans(kinds: tuple[str, ...] | None = None) -> Column:
    """``spans`` as text: ``kind:start:end``, joined by commas."""
    chosen = F.col("spans")
    if kinds is not None:
        chosen = F.filter(chosen, lambda one: one["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")
