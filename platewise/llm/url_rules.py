"""URL filtering: a list of known rules, and rules mined for all other URLs.

Known rules name a host and a path prefix.  The verdicts that they give are the
labels from which FP-growth mines combinations of URL tokens that go with one
verdict.  A known rule for some folders of a host says nothing about its other
pages, so its labels count only for combinations that name the folder.  A
combination that names no host must hold on several unrelated sites.  The mined
rules, pruned by support and confidence, are matched through an inverted index
from tokens to rules.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import Workspace

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlFilter:
    """``rules`` maps ``host/path-prefix`` to a verdict.  A mined rule needs a
    share ``support`` of the labelled URLs and the ``confidence`` that its
    tokens go with its verdict, and if it names no host, known rules of at least
    ``sites`` sites that say so, however many pages each of them covers.  A URL
    that none fits gets ``otherwise``."""

    rules: tuple[tuple[str, str], ...]
    support: float = 0.005
    confidence: float = 0.9
    sites: int = 3
    otherwise: str = ALLOW


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host with A-Z lower-cased, path, and query; empty without ``://`` or if null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def known_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, or null, as a struct of ``rule``, ``verdict``,
    ``depth``, the number of folders that it names, and ``site``, the last two
    parts of its host.  A rule fits its host, all subdomains of it, and paths that
    start with its path; between rules of equal length, blocking wins."""
    ordered = sorted(rules, key=lambda one: (-len(one[0]), one[1] != BLOCK, one[0]))
    found = F.lit(None).cast("struct<rule:string,verdict:string,depth:int,site:string>")
    for rule, verdict in reversed(ordered):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith(f".{rule[:at]}")) & path.startswith(rule[at:])
        depth = len(rule[at:].rstrip("/").split("/")) - 1
        site = ".".join(rule[:at].split(".")[-2:])
        one = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(depth).alias("depth"), F.lit(site).alias("site"))
        found = F.when(fits, one).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """All distinct tokens of a URL: parts of the host, its ending, all parts of the
    path, and the names of query parameters.  Numbers, also before a file ending,
    are left out, as they name single pages."""
    parts = F.split(host, r"[.-]")
    named = F.transform(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), lambda one: F.concat(F.lit("host:"), one))
    ending = F.array(F.concat(F.lit("ending:"), F.element_at(parts, -1)))
    folders = F.transform(F.split(path, "/"), lambda one: F.concat(F.lit("path:"), one))
    keys = F.transform(F.split(query, "[&;]"), lambda one: F.concat(F.lit("query:"), F.substring_index(one, "=", 1)))
    tokens = F.filter(F.concat(named, ending, folders, keys), lambda one: ~one.rlike(r":[0-9]*(\.[A-Za-z]+)?$"))
    return F.array_sort(F.array_distinct(tokens))


def rule_folders(path: Column, depth: Column) -> Column:
    """Tokens of the folders that the known rule of a page looks at."""
    return F.transform(F.slice(F.split(path, "/"), F.lit(2), depth), lambda one: F.concat(F.lit("path:"), one))


def common_names(labelled: DataFrame, settings: UrlFilter) -> DataFrame:
    """One row with ``names``, a map from each token that is frequent enough for a
    rule to the name that it shares with all tokens of the same labelled URLs.

    Such tokens can stand for each other in any rule, so a long common path costs
    mining no more than one folder.  Folders of known rules keep their own names,
    and parts of a host share theirs only among themselves, as rules treat both
    apart; known rules that name dozens of folders therefore make mining slow.  At
    most the mean number of tokens of a URL over ``support`` are frequent."""
    least = settings.support * labelled.count()
    urls = labelled.groupBy("tokens").agg(F.count("*").alias("pages"))
    urls = urls.select(F.explode("tokens").alias("token"), "pages", F.xxhash64("tokens").alias("one"), F.xxhash64(F.lit(1), "tokens").alias("two"))
    where = urls.groupBy("token").agg(F.sum("pages").alias("pages"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    folders = labelled.select(F.explode("folders").alias("token")).distinct().withColumn("own", F.col("token"))
    kind = F.coalesce("own", F.when(F.col("token").startswith("host:"), "host").otherwise(""))
    frequent = where.where(F.col("pages") >= least).join(folders, "token", "left").withColumn("kind", kind)
    name = F.min("token").over(Window.partitionBy("kind", "one", "two"))
    return frequent.select("token", name.alias("name")).agg(F.map_from_entries(F.collect_list(F.struct("token", "name"))).alias("names"))


def mine_rules(labelled: DataFrame, settings: UrlFilter, work: Workspace) -> DataFrame:
    """Rules ``(tokens, verdict, confidence)`` from URLs with ``tokens``, a
    ``verdict``, the ``site`` of the known rule that gave it, and ``folders``,
    without which the verdict does not hold.

    The confidence is the share of URLs with the tokens that have the verdict
    for no other reason than these tokens' folders or the whole host.  Rules that
    add tokens to a rule of the same verdict and no lower confidence say nothing
    new and are dropped."""
    label = F.concat_ws("/", F.concat(F.lit("verdict:"), "verdict"), "site", "folders")
    items = labelled.select(F.concat("tokens", F.array(label)).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=settings.support).fit(items).freqItemsets
    found = found.select(
        F.array_sort(F.filter("items", lambda one: ~one.startswith("verdict:"))).alias("tokens"),
        F.split(F.get(F.filter("items", lambda one: one.startswith("verdict:")), F.lit(0)), "/").alias("label"),
        "freq",
    ).where("size(tokens) > 0")
    found = work.save(found, "item-sets")
    named = F.size(F.array_except(F.slice("label", F.lit(3), F.size("label")), "tokens")) == 0
    general = ~F.exists("tokens", lambda one: one.startswith("host:"))
    mined = (
        found.where(F.col("label").isNotNull() & named)
        .groupBy("tokens", F.substring_index(F.get("label", F.lit(0)), ":", -1).alias("verdict"))
        .agg(F.sum("freq").alias("agreeing"), F.countDistinct(F.get("label", F.lit(1))).alias("sites"))
        .where(~general | (F.col("sites") >= settings.sites))
        .join(found.where("label is null").select("tokens", "freq"), "tokens")
        .select("tokens", "verdict", (F.col("agreeing") / F.col("freq")).alias("confidence"))
        .where(F.col("confidence") >= settings.confidence)
    )
    # A set within another one is found by its first token alone.
    shorter = mined.select(
        F.get("tokens", F.lit(0)).alias("token"),
        F.col("tokens").alias("fewer"),
        F.col("verdict").alias("same"),
        F.col("confidence").alias("least"),
    )
    fits = (F.size(F.array_except("fewer", "tokens")) == 0) & (F.size("fewer") < F.size("tokens"))
    implied = fits & (F.col("same") == F.col("verdict")) & (F.col("least") >= F.col("confidence"))
    return (
        mined.withColumn("token", F.explode("tokens"))
        .join(shorter, "token", "left")
        .groupBy("tokens", "verdict", "confidence")
        .agg(F.max(F.coalesce(implied, F.lit(False))).alias("implied"))
        .where("not implied")
        .drop("implied")
    )


def judge_urls(pages: DataFrame, settings: UrlFilter) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the known ``rule`` (or
    null), the ``verdict`` and the ``confidence`` of a mined verdict.

    Pages are first reduced to their distinct token sets, so a frequent host is
    judged once.  Of several mined rules the most confident decides, then the
    blocking one.  A null or malformed url has an empty host and no tokens.
    """
    work = Workspace(pages.sparkSession, "url-rules")
    host, path, query = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"))
    rows = rows.withColumn("known", known_rule(F.col("host"), F.col("path"), settings.rules))
    rows = work.save(rows.withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col("query"))).drop("query"), "pages")

    folders = rule_folders(F.col("path"), F.col("known.depth")).alias("folders")
    known = rows.where("known is not null and size(tokens) > 0").select("tokens", "known.verdict", "known.site", folders)
    names = work.save(common_names(known, settings), "names")

    def renamed(urls: DataFrame) -> DataFrame:
        shared = F.transform("tokens", lambda one: F.try_element_at("names", one))
        return urls.crossJoin(F.broadcast(names)).withColumn("tokens", F.array_sort(F.array_distinct(F.array_compact(shared)))).drop("names")

    labelled, rows = renamed(known), renamed(rows)
    mined = work.save(mine_rules(labelled, settings, work).withColumn("number", F.monotonically_increasing_id()), "rules")
    index = mined.select(F.explode("tokens").alias("token"), "number", "verdict", "confidence", F.size("tokens").alias("needed"))
    unknown = rows.where("known is null").select("tokens").distinct()
    hits = (
        unknown.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "number", "verdict", "confidence", "needed")
        .count()
        .where("count = needed")
    )
    best = F.max(F.struct("confidence", (F.col("verdict") == BLOCK).alias("blocks"), "verdict"))
    judged = work.save(hits.groupBy("tokens").agg(best.alias("mined")), "judged")
    verdict = F.coalesce("known.verdict", "mined.verdict", F.lit(settings.otherwise))
    confidence = F.when(F.col("known").isNull(), F.col("mined.confidence"))
    return rows.join(judged, "tokens", "left").select(
        "page_id", "host", "path", F.col("known.rule").alias("rule"), verdict.alias("verdict"), confidence.alias("confidence")
    )
