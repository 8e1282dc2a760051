"""Landing tables from the operational database.

``read_jdbc_table`` reads a table in parallel slices: Spark splits the range
of a numeric, date or timestamp column into ``slices`` predicates and each
task reads one slice over its own connection.  ``Database`` finds the ranges
itself, also for text keys.  ``land_tables`` copies sources into bronze
unchanged and reports what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.sinks import Lakehouse


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    slice_column: str,
    lower_bound: str,
    upper_bound: str,
    slices: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC in ``slices`` parallel range slices of ``slice_column``.

    Bounds only decide the slice width; rows outside them land in the first
    or last slice, so nothing is filtered.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", slice_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", str(slices))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


@dataclass(frozen=True)
class Database:
    """A SQL database at a JDBC address, whose tables are read in ``slices``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    slices: int = 8

    def _query(self, statement: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, query=statement, **self.properties).load()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(column)

    def by_time(self, table: str, column: str, since: int | None = None) -> DataFrame:
        """The table in slices of a timestamp column's range, from ``since`` (in
        microseconds since 1970) where only later rows will be used."""
        name = self._quoted(column)
        low, high = self._query(f"SELECT MIN({name}) AS low, MAX({name}) AS high FROM {table}").select(
            *[F.date_format(end, "yyyy-MM-dd HH:mm:ss.SSSSSS") for end in (
                F.greatest("low", F.timestamp_micros(F.lit(since).cast("long"))), F.col("high"))]
        ).first()
        if low is None or high is None or low >= high:
            return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))
        return read_jdbc_table(self.spark, self.url, table, column, low, high, self.slices, self.properties)

    def by_key(self, table: str, key: str) -> DataFrame:
        """The table in slices of about equal numbers of rows, cut at values of a
        text key.  The database needs ``OFFSET`` and ``FETCH``, and should have an
        index on the key."""
        name = self._quoted(key)
        rows = int(self._query(f"SELECT COUNT({name}) AS n FROM {table}").first()[0])
        places = sorted({rows * part // self.slices for part in range(1, self.slices)} - {0})
        if not places:
            return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))
        cuts = " UNION ALL ".join(
            f"SELECT * FROM (SELECT {name} AS k FROM {table} WHERE {name} IS NOT NULL ORDER BY {name} "
            f"OFFSET {place} ROWS FETCH NEXT 1 ROWS ONLY) c{place}"
            for place in places
        )
        # The database's own order decides, so cuts keep the order of their places.
        values = list(dict.fromkeys("'" + row[0].replace("'", "''") + "'" for row in self._query(cuts).collect()))
        slices = [f"{name} < {values[0]} OR {name} IS NULL"]
        slices += [f"{name} >= {low} AND {name} < {high}" for low, high in zip(values, values[1:])]
        slices.append(f"{name} >= {values[-1]}")
        return self.spark.read.jdbc(self.url, table, predicates=slices, properties=dict(self.properties))


def land_tables(lake: Lakehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Write each source unchanged as a bronze table of the same name.

    Returns one row per table: ``source_table``, ``rows_landed`` (rows in the
    written table) and ``distinct_keys`` (distinct non-NULL values of its
    first column), counted from what was written.
    """
    reports = []
    for name, df in sources.items():
        lake.write(df, "bronze", name)
        landed = lake.read("bronze", name)
        first = landed.columns[0]
        reports.append(
            landed.agg(
                F.lit(name.lower()).alias("source_table"),
                F.count(F.lit(1)).alias("rows_landed"),
                F.count_distinct(first).alias("distinct_keys"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
