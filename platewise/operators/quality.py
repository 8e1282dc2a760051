"""Named row-level quality rules that drop failing rows.

A rule keeps a row only when its predicate is true; NULL counts as a failure,
as in a SQL ``WHERE``.  Rules are SQL expression strings evaluated on the
dataset's output columns, so they read like the rule catalogue they come from.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class QualityRules:
    """An ordered set of named rules over one dataset."""

    def __init__(self, rules: Mapping[str, str]):
        self.rules = dict(rules)

    def __iter__(self):
        return iter(self.rules.items())

    @property
    def names(self) -> list[str]:
        return list(self.rules)

    def passes(self, name: str) -> Column:
        """True when the named rule holds; NULL is folded to false."""
        return F.coalesce(F.expr(self.rules[name]), F.lit(False))

    def all_pass(self) -> Column:
        cond = F.lit(True)
        for name in self.rules:
            cond = cond & self.passes(name)
        return cond

    def failed(self) -> Column:
        """Names of the rules that a row fails, in alphabetical order."""
        names = [F.when(~self.passes(name), F.lit(name)) for name in sorted(self.rules)]
        return F.array_compact(F.array(*names))

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep the rows that pass every rule."""
        return df.filter(self.all_pass())

    def apply_observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Keep passing rows and record, on ``observation``, the rows seen and the
        failures per rule, counted while the result is written."""
        metrics = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_if(~self.passes(name)).alias(name) for name in self.rules
        ]
        return self.apply(df.observe(observation, *metrics))

    def apply_observed_stream(self, df: DataFrame, name: str) -> DataFrame:
        """As ``apply_observed`` for a stream: the counts of each micro-batch
        appear under ``name`` in the query progress (``observedMetrics``)."""
        metrics = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_if(~self.passes(rule)).alias(rule) for rule in self.rules
        ]
        return self.apply(df.observe(name, *metrics))

    def failure_counts(self, df: DataFrame, by: list[str] | None = None) -> DataFrame:
        """One row per rule (and per ``by`` group): ``rule_name``,
        ``failed_rows``, ``total_rows`` and ``kept_rows`` (rows passing every
        rule), in a single pass over ``df``."""
        by = by or []
        aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(self.all_pass()).alias("kept_rows")]
        aggs += [F.count_if(~self.passes(name)).alias(f"failed_{i}") for i, name in enumerate(self.rules)]
        counts = df.groupBy(*by).agg(*aggs)
        per_rule = F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule_name"), F.col(f"failed_{i}").alias("failed_rows"))
                    for i, name in enumerate(self.rules)
                ]
            )
        )
        return counts.select(*by, per_rule.alias("r"), "total_rows", "kept_rows").select(
            *by, "r.rule_name", "r.failed_rows", "total_rows", "kept_rows"
        )
