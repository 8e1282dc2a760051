"""Landing only the new rows of growing source tables.

Each source has a mark, a timestamp column in whose order its rows arrive.  The
greatest landed mark is kept between runs, and a run reads rows from there on.
Rows at the kept mark, or without a mark, can arrive in any run; they are compared
with the landed ones as whole rows, copies counted, so that each lands once.

The mark is kept only after its rows have landed.  If a run fails while it appends,
the next one compares everything above the kept mark and adds what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.sinks import Lakehouse

#: Bronze table with the marks that were reached: one row per source table and run
#: that landed rows.
MARKS = "landing_marks"


def _micros(value: int | None) -> Column:
    return F.timestamp_micros(F.lit(value).cast("long"))


class IncrementalLanding:
    """Bronze tables of ``lake`` that follow growing source tables."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def kept_marks(self) -> dict[str, int]:
        """The greatest mark of each source table, in microseconds since 1970."""
        if not self.lake.has("bronze", MARKS):
            return {}
        marks = self.lake.read("bronze", MARKS).groupBy("source_table").agg(F.max(F.unix_micros("high_mark")))
        return dict(map(tuple, marks.collect()))

    def _add(self, rows: DataFrame, name: str) -> None:
        # A first write is a version of its own, which counts only when complete.
        self.lake.write(rows, "bronze", name, mode="append" if self.lake.has("bronze", name) else "overwrite")

    def land(self, name: str, mark: str, read: Callable[[int | None], DataFrame]) -> None:
        """Append the rows of one source table that have not landed yet.

        ``read`` gets the kept mark and returns the table, or at least its rows
        from there on and those without a mark.  Rows may arrive while it is read:
        those above the greatest mark at the start are left for the next run."""
        kept = self.kept_marks().get(name)

        def recent(rows: DataFrame) -> DataFrame:
            return rows if kept is None else rows.where(F.col(mark).isNull() | (F.col(mark) >= _micros(kept)))

        source = recent(read(kept))
        newest = source.agg(F.max(F.unix_micros(mark))).first()[0]
        source = source.where(F.col(mark).isNull() | (F.col(mark) <= _micros(newest)))
        if self.lake.has("bronze", name):
            self.lake.register("bronze", name)
            landed = recent(self.lake.read("bronze", name)).select(*source.columns)
            reached = landed.agg(F.max(F.unix_micros(mark))).first()[0]
            above = F.coalesce(F.col(mark) > _micros(reached), F.col(mark).isNotNull())
            missing = source.where(~above).exceptAll(landed)
            grown = newest is not None and (reached is None or newest > reached)
            if grown:
                self._add(source.where(above).unionByName(missing), name)
            elif not missing.isEmpty():
                self._add(missing, name)
        else:
            self._add(source, name)
        if newest is not None and newest != kept:
            row = self.lake.spark.range(1).select(F.lit(name).alias("source_table"), _micros(newest).alias("high_mark"))
            self._add(row, MARKS)

    def report(self, marks: dict[str, str]) -> DataFrame:
        """Per source table its landed rows, distinct whole rows and greatest mark."""
        parts = []
        for name, mark in marks.items():
            landed = self.lake.read("bronze", name)
            rows = landed.groupBy(*landed.columns).agg(F.count("*").alias("_copies"))
            parts.append(
                rows.agg(
                    F.lit(name).alias("source_table"),
                    F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_landed"),
                    F.count("*").alias("distinct_rows"),
                    F.max(mark).alias("high_mark"),
                )
            )
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        return report
